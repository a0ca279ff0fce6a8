"""Jobs that run each corpus operator on a directory of tables with production settings.

The jobs report sizes and digests instead of texts and token ids; the operators return the data itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size, unhex

from parcelwatt.llm import line_dedup, packing, quality, sharding, substring_dedup
from parcelwatt.llm.decontamination import measure_contamination
from parcelwatt.llm.jaccard_join import JaccardJoin
from parcelwatt.llm.language import MAX_TRAINING_TEXTS, fit_identifier
from parcelwatt.llm.ngram_counts import NgramCounts
from parcelwatt.llm.ngram_scoring import score_texts
from parcelwatt.llm.page_differencing import extract_main_text
from parcelwatt.llm.phrase_index import PhraseIndex
from parcelwatt.llm.tables import store, text_bytes
from parcelwatt.llm.tokenization import default_tokenizer_path, tokenize_into_pieces
from parcelwatt.storage.parquet import read_table


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def document_languages(
    spark: SparkSession, data_dir: str, max_training_texts: int = MAX_TRAINING_TEXTS
) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, n_folds=3)
    identifier = fit_identifier(docs.filter(~held_out), max_training_texts)
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        identifier.predict(col("text")).alias("found"),
    )
    return predictions.select("doc_id", "held_out", "found.*")


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, the rules it fails, and whether it is kept."""
    audit = quality.apply_policy(
        store(quality.build_audit_table(_read_documents(spark, data_dir)))
    )
    report = audit.withColumn("base_failed", ~quality.BASE_POLICY.keeps())
    main_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(
        *main_cols, *(name for name in report.columns if name not in main_cols)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an n-gram model of the corpus. One seventh are ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, n_folds=7)
    counts = NgramCounts.gather(docs.filter(~held_out))
    return score_texts(docs, counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of common lines removed from each document and a digest of the remaining text."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.selectExpr(
        "row.doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched item ids."""
    index = PhraseIndex.build(_read_documents(spark, data_dir))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = sharding.N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating duplicates.

    A document's size is its UTF-8 byte length plus one; null text is treated as empty. A byte-balanced
    assignment does not predict placement after adding a shard, so ``grown_shard`` is null.
    """
    metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        length(text_bytes()).alias("n_bytes"),
        crc32(text_bytes()).alias("text_crc32"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )
    assigned = sharding.assign_shards(
        metadata, col("digest"), col("n_bytes") + 1, col("doc_id"), n_shards
    )
    return assigned.selectExpr(
        "row.doc_id",
        "size",
        "row.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report the position of each tokenized document piece in the packed 4,096-token training sequences."""
    return packing_report(_read_documents(spark, data_dir), tokenizer_path)


def packing_report(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row per piece with a checksum instead of its token ids."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path or default_tokenizer_path(), packing.MAX_SEQUENCE_LENGTH
    )
    packed = packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc.doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "from_pattern",
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document as long repeated substrings, and a digest of the rest."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = length(text_bytes("row.text")).cast("bigint")
    return substring_dedup.remove_spans(
        docs, substring_dedup.find_repeated_spans(docs)
    ).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate class (its lowest ``doc_id``) and number of similar documents."""
    classes = JaccardJoin.prepare(_read_documents(spark, data_dir)).classes()
    return classes.selectExpr("doc.doc_id", "leader.doc_id AS class_id", "n_links")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
