"""Map appraisal attributes to the labels used by simulated building archetypes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr

from parcelwatt.functions.text import literal, quoted

# Start year of each construction decade. Archetypes end at the 2010s, so newer homes use that bin.
VINTAGES = {
    "<1940": None,
    **{f"{decade}s": decade for decade in range(1940, 2020, 10)},
}

# Minimum floor area of each size bin, in square feet. Archetypes labelled 4000+ are mansions,
# so homes stay in the next smaller bin until they reach 6000.
AREA_BINS = {
    "0-499": None,
    "500-749": 500,
    "750-999": 750,
    "1000-1499": 1000,
    "1500-1999": 1500,
    "2000-2499": 2000,
    "2500-2999": 2500,
    "3000-3999": 3000,
    "4000+": 6000,
}
OVERSIZED = "4000+"

# Mappings from appraisal codes to archetype labels.
FOUNDATION_TYPES = {
    "SLAB": "Slab",
    "PIER AND B": "Ambient",
    "WOOD POST": "Ambient",
}
ROOF_MATERIALS = {
    "COMPOSITIO": "Composition Shingles",
    "WOOD SHING": "Wood Shingles",
    "METAL": "Metal, Dark",
    "TILE": "Tile, all",
}

# Archetype roof labels that the appraisal roll does not distinguish.
MERGED_ROOFS = {
    "Tile, Clay or Ceramic": "Tile, all",
    "Tile, Concrete": "Tile, all",
}


def bin_label(column: str, bins: Mapping[str, int | None]) -> Column:
    """Return the label of the last bin whose lower bound is at most the value. The first bin has no lower bound."""
    first_label, *other_labels = bins
    column_sql = quoted(column)
    cases = " ".join(
        f"WHEN {column_sql} >= {bins[label]} THEN {literal(label)}"
        for label in reversed(other_labels)
    )
    return expr(
        f"CASE {cases} WHEN {column_sql} IS NOT NULL THEN {literal(first_label)} END"
    )


def translate(column: str, labels: Mapping[str, str]) -> Column:
    """Map each code to its label, returning null for unmapped codes."""
    cases = " ".join(
        f"WHEN {literal(code)} THEN {literal(labels[code])}" for code in labels
    )
    return expr(f"CASE {quoted(column)} {cases} END" if labels else "string(NULL)")


def merge_labels(column: str, labels: Mapping[str, str]) -> Column:
    """Replace labels using the mapping, leaving unmapped labels unchanged."""
    return coalesce(translate(column, labels), col(quoted(column)))
