"""Rules for matching homes to archetypes: labels, code crosswalks and tiers."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from parcelwatt.functions import vocabulary
from parcelwatt.functions.text import literal


class MatchKey(NamedTuple):
    """A home column, the corresponding archetype column, and the letter used for them in tier strings."""

    home: str
    archetype: str
    letter: str


VINTAGE = MatchKey("vintage", "in_vintage", "V")
STORIES = MatchKey("num_floors", "in_geometry_stories", "S")
AREA = MatchKey("area_bin", "in_geometry_floor_area", "A")
FOUNDATION = MatchKey("foundation_type", "in_geometry_foundation_type", "F")
ROOF = MatchKey("roof_material", "in_roof_material", "R")
MATCH_KEYS = (VINTAGE, STORIES, AREA, FOUNDATION, ROOF)

# Keys that must match between home and archetype in each tier, from strictest to loosest.
TIERS = ("VSAFR", "VSAR", "VSAF", "VSA", "VA", "V")
# The appraisal roll records five floors individually and groups any higher ones as a sixth.
MAX_STORIES = 6


@dataclass(frozen=True)
class MatchRules:
    """Configuration for labelling homes and choosing which labels must match an archetype.

    Bins map labels to lower bounds in ascending order, and crosswalks map appraisal codes to
    labels. ``merged_roofs`` remaps archetype roof labels. A tier is a string of match key letters.
    """

    tiers: Sequence[str] = TIERS
    vintages: Mapping[str, int | None] = field(default_factory=vocabulary.VINTAGES.copy)
    area_bins: Mapping[str, int | None] = field(
        default_factory=vocabulary.AREA_BINS.copy
    )
    foundation_types: Mapping[str, str] = field(
        default_factory=vocabulary.FOUNDATION_TYPES.copy
    )
    roof_materials: Mapping[str, str] = field(
        default_factory=vocabulary.ROOF_MATERIALS.copy
    )
    merged_roofs: Mapping[str, str] = field(
        default_factory=vocabulary.MERGED_ROOFS.copy
    )

    def __post_init__(self):
        letters = {key.letter for key in MATCH_KEYS}
        if (
            isinstance(self.tiers, str)
            or not self.tiers
            or not all(t and set(t) <= letters for t in self.tiers)
        ):
            raise ValueError(
                f"Give tiers as a list of strings of the letters VSAFR, not {self.tiers!r}"
            )
        if len(set(map(frozenset, self.tiers))) < len(self.tiers):
            raise ValueError(f"Two of the tiers {self.tiers!r} compare the same keys")

    def home_labels(self) -> dict[str, Column]:
        """Return expressions that map a home's vintage, area, foundation and roof to archetype labels."""
        return {
            VINTAGE.home: vocabulary.bin_label("yr_built", self.vintages),
            AREA.home: vocabulary.bin_label("main_area", self.area_bins),
            FOUNDATION.home: vocabulary.translate("foundation", self.foundation_types),
            ROOF.home: vocabulary.translate("roof_covering", self.roof_materials),
        }

    def archetype_roof(self) -> Column:
        return vocabulary.merge_labels(ROOF.archetype, self.merged_roofs)

    def tiers_with(self, *keys: MatchKey) -> list[int]:
        """Return the 1-based numbers of the tiers that include all of ``keys``."""
        return [
            number
            for number, tier in enumerate(self.tiers, 1)
            if all(key.letter in tier for key in keys)
        ]

    @property
    def labels(self) -> dict[MatchKey, list[str]]:
        """All possible home labels for each match key."""
        return {
            VINTAGE: list(self.vintages),
            STORIES: [str(n) for n in range(MAX_STORIES + 1)],
            AREA: list(self.area_bins),
            FOUNDATION: sorted(set(self.foundation_types.values())),
            ROOF: sorted(set(self.roof_materials.values())),
        }

    @property
    def n_codes(self) -> int:
        """The number of possible ``code_sql`` values (12,000 by default), independent of table size."""
        return math.prod(len(labels) + 1 for labels in self.labels.values())

    def code_sql(self, side: str) -> str:
        """Build SQL that encodes the five labels of a 'home' or 'archetype' as one mixed-radix integer.

        Each match key is one digit, which is 0 if the label is null or not a valid home label.
        """
        digits = ["0"]
        for key, labels, place_value in self._digits():
            if labels:
                cases = (
                    f"WHEN {literal(label)} THEN {n * place_value}"
                    for n, label in enumerate(labels, 1)
                )
                digits.append(
                    f"CASE string({getattr(key, side)}) {' '.join(cases)} ELSE 0 END"
                )
        return " + ".join(digits)

    def by_tier(self, encoded: DataFrame) -> DataFrame:
        """Expand each row into one row per ``tier`` whose labels in ``_code`` are all known.

        ``group_id`` encodes only the labels used by that tier.
        """
        digits = {
            key.letter: f"nullif(int(_code DIV {place_value}) % {len(labels) + 1}, 0) * {place_value}"
            for key, labels, place_value in self._digits()
        }
        stack_args = (
            f"{n}, " + " + ".join(map(digits.get, sorted(set(tier))))
            for n, tier in enumerate(self.tiers, 1)
        )
        stacked = encoded.selectExpr(
            "*",
            f"stack({len(self.tiers)}, {', '.join(stack_args)}) AS (tier, group_id)",
        )
        return stacked.filter("group_id IS NOT NULL")

    def _digits(self):
        place_value = 1
        for key, labels in self.labels.items():
            yield key, labels, place_value
            place_value *= len(labels) + 1


DEFAULT_RULES = MatchRules()
