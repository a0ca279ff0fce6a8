"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages on the same host share a template, and pages with similar paths share more of it. Each page's
lines are therefore aligned with its neighbour's, and matching lines are removed. Markup overrides
the diff in two cases: boilerplate such as adverts and comments is removed even if it varies between
pages, and article prose is kept even if the neighbour quotes it.

Each page is parsed once. Sorting and pairing use line hashes instead of text, in fixed-size ranges
that can split a host, so large hosts do not cause skew.
"""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lag,
    lead,
    length,
    lower,
    regexp_extract,
    size,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from parcelwatt.llm.alignment import lcs_positions
from parcelwatt.llm.html_lines import LineRole, extract_text_lines
from parcelwatt.llm.tables import map_batches, store, materialize_lookup, text_bytes
from parcelwatt.llm.texts import as_bytes, iter_chunks
from parcelwatt.operators.joins import join_lookup
from parcelwatt.operators.ranking import number_rows

# A neighbour that shares more than this fraction of a page's text may be a near-duplicate.
NEAR_DUPLICATE_THRESHOLD = 0.6

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^/?#]*\]|[^/?#:]*)[^/?#]*([^#]*)"
_PARSED_SCHEMA = (
    "page_id bigint, url string, fingerprint binary, "
    "lines array<string>, roles array<tinyint>, hashes array<bigint>, weights array<int>"
)
_PAGE_KEYS = ["host", "fingerprint"]
_PAGES_PER_RANGE = 32


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Parse the ``html`` column and return ``page_id``, ``url``, ``text`` and ``n_shared_lines`` for every row.

    ``text`` holds the remaining lines joined by newlines, and is empty for a null or empty page.
    ``n_shared_lines`` counts the lines removed by the diff. A page with no host, or the only page on its
    host, is filtered by markup alone. Pages with the same host and lines, such as duplicate rows, are
    treated as a single page with the lexicographically smallest path.
    """
    source = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_bytes("html").alias("text"),
    )
    parsed = store(map_batches(source, _parse_pages, _PARSED_SCHEMA)).withColumns(
        {
            "host": lower(regexp_extract("url", _URL_PATTERN, 1)),
            "path": regexp_extract("url", _URL_PATTERN, 2),
        }
    )
    shared = map_batches(
        _with_neighbours(parsed),
        _diff_pages,
        "host string, fingerprint binary, shared array<int>",
    )
    joined = join_lookup(
        parsed,
        materialize_lookup(shared, size("shared") * 4 + length("host")),
        _PAGE_KEYS,
    )
    main_text = arrow_udf(_remove_boilerplate, "text string, n_shared_lines bigint")(
        "lines", "roles", "shared"
    )
    return joined.select("page_id", "url", main_text.alias("rest")).select(
        "page_id", "url", "rest.*"
    )


def _with_neighbours(parsed: DataFrame) -> DataFrame:
    """Return each distinct ``page`` per host with its neighbours in path order, as ``before`` and ``after``."""
    features = struct("path", "hashes", "weights")
    distinct = (
        parsed.filter("host != '' AND size(hashes) > 0")
        .groupBy(_PAGE_KEYS)
        .agg(F.min(features).alias("page"))
    )
    numbered = number_rows(distinct, [], ["host", "page.path", "fingerprint"], "number")
    # Replicate each range's first and last page to the adjacent range so lag/lead work across boundaries.
    ranges_expr = f"sequence((number - 1) DIV {_PAGES_PER_RANGE}, (number + 1) DIV {_PAGES_PER_RANGE})"
    range_window = Window.partitionBy("range", "host").orderBy("number")
    return (
        numbered.withColumn("range", explode(expr(ranges_expr)))
        .withColumns(
            {
                "before": lag("page").over(range_window),
                "after": lead("page").over(range_window),
            }
        )
        .filter(f"range = number DIV {_PAGES_PER_RANGE}")
        .select(*_PAGE_KEYS, "page", "before", "after")
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in iter_chunks(batches):
        features = [
            _extract_page_features(extract_text_lines(html.decode(errors="replace")))
            for html in as_bytes(chunk["text"])
        ]
        yield chunk["page_id"], chunk["url"], *map(list, zip(*features, strict=True))


def _extract_page_features(lines: list[tuple[str, LineRole]]) -> tuple:
    """Return the page fingerprint and each line's text, role, hash and weight. Boilerplate text is left empty."""
    roles = [int(role) for _, role in lines]
    hashes = [xxh3_64_intdigest(text.encode()) >> 1 for text, _ in lines]
    texts = ["" if role == LineRole.FURNITURE else text for text, role in lines]
    return (
        xxh3_128_digest(np.array(hashes + roles, "<i8").tobytes()),
        texts,
        roles,
        hashes,
        list(map(len, texts)),
    )


def _diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        triples = zip(batch["page"], batch["before"], batch["after"], strict=True)
        shared = [
            _find_shared_lines(*(page.as_py() for page in triple)) for triple in triples
        ]
        yield *batch.select(_PAGE_KEYS).filter(
            [bool(lines) for lines in shared]
        ).columns, list(filter(None, shared))


def _find_shared_lines(page: dict, *neighbours: dict | None) -> list[int]:
    """Return the positions of the lines ``page`` shares with the neighbour that has the longest common path prefix.

    If that neighbour may be a near-duplicate, use the one with the least overlap instead. Neighbours that
    share all of the page's text are ignored.
    """
    candidates = sorted(
        filter(None, neighbours),
        key=lambda other: -len(commonprefix([page["path"], other["path"]])),
    )
    min_overlap = total_weight = sum(page["weights"])
    shared = []
    for neighbour in candidates:
        positions = lcs_positions(page["hashes"], neighbour["hashes"])
        if (
            overlap := sum(page["weights"][position] for position in positions)
        ) < min_overlap:
            min_overlap, shared = overlap, positions
        if min_overlap <= NEAR_DUPLICATE_THRESHOLD * total_weight:
            break
    return shared


def _remove_boilerplate(lines: pa.Array, roles: pa.Array, shared: pa.Array) -> pa.Array:
    texts, counts = [], []
    for page_lines, page_roles, shared_positions in zip(
        lines, roles.to_pylist(), shared.to_pylist(), strict=True
    ):
        removed = {
            position
            for position in shared_positions or ()
            if page_roles[position] != LineRole.PROSE
        }
        texts.append(
            "\n".join(
                line
                for i, line in enumerate(page_lines.as_py())
                if line and i not in removed
            )
        )
        counts.append(len(removed))
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), pa.array(counts)], ["text", "n_shared_lines"]
    )
