"""The pipeline from appraisal roll to load comparison, for one input directory and configuration."""

import json
import zlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parcelwatt import defaults
from parcelwatt.operators.archetypes import (
    candidate_groups,
    sample_candidates,
    match_tiers,
    number_candidates,
    pool_members,
    prepare_pool,
    with_match_keys,
)
from parcelwatt.operators.comparison import compare
from parcelwatt.operators.filters import Labels, normalize_labels, filter_labels
from parcelwatt.operators.match_rules import DEFAULT_RULES, MatchRules
from parcelwatt.operators.meter_repair import repair_readings
from parcelwatt.operators.meters import pivot_by_year
from parcelwatt.operators.profiles import estimate_zone_load
from parcelwatt.operators.roll import Roll
from parcelwatt.operators.summaries import summarize_homes_in_zips
from parcelwatt.session import run_concurrently
from parcelwatt.sources.catalog import open_catalog
from parcelwatt.sources.simulations import (
    has_profile_table,
    read_archetypes,
    read_profiles,
)
from parcelwatt.storage.folders import qualify_path
from parcelwatt.storage.parquet import read_table


@dataclass(frozen=True)
class Study:
    """Exposes each stage of a study as a DataFrame, built lazily on first access.

    ``state``, ``city`` and ``building_type`` filter the archetype pool, ``rules`` determine each home's
    candidates and ``seed`` controls sampling. ``roll_year`` selects records from a catalog of deliveries.
    ``zips`` filters homes and meters by ZIP code. ``years`` are the metered years to report, and
    ``baseline_years`` are averaged into a typical year. With ``repair_meters``, redelivered readings
    are deduplicated and faulty ones are imputed; otherwise all readings are summed as delivered.
    """

    spark: SparkSession
    data_dir: str
    state: str = defaults.STATE
    city: str = defaults.CITY
    building_type: str = defaults.DETACHED
    seed: int = defaults.SEED
    zips: Labels = None
    years: Sequence[int] = defaults.METER_YEARS
    baseline_years: Sequence[int] = defaults.BASELINE_YEARS
    rules: MatchRules = DEFAULT_RULES
    roll_year: int = defaults.ROLL_YEAR
    repair_meters: bool = False

    @property
    def fingerprint(self) -> int:
        """A checksum of the input path and configuration that identifies this study's results."""
        list_params = (
            normalize_labels(self.zips, "zips"),
            self.years,
            self.baseline_years,
        )
        params = [
            self.state,
            self.city,
            self.building_type,
            self.seed,
            *map(sorted, list_params),
        ]
        params += [
            asdict(self.rules),
            self.roll_year,
            self.repair_meters,
            qualify_path(self.spark, str(self.data_dir)),
        ]
        return zlib.crc32(json.dumps(params).encode())

    @cached_property
    def roll(self) -> Roll:
        return open_catalog(self.spark, self.data_dir, self.roll_year)

    @cached_property
    def homes(self) -> DataFrame:
        """One row per single-family property."""
        return summarize_homes_in_zips(self.roll, self.zips)

    @cached_property
    def keyed_homes(self) -> DataFrame:
        """The homes whose year is known, with their match keys."""
        return with_match_keys(self.homes, self.rules)

    @cached_property
    def archetypes(self) -> DataFrame:
        return read_archetypes(self.spark, self.data_dir)

    @cached_property
    def pool_members(self) -> DataFrame:
        """The raw rows of the archetypes eligible for sampling."""
        return pool_members(self.archetypes, self.state, self.city, self.building_type)

    @cached_property
    def pool(self) -> DataFrame:
        return prepare_pool(self.pool_members, self.rules)

    @cached_property
    def matches(self) -> DataFrame:
        """The keyed homes with their match tier and candidate count."""
        return match_tiers(self.keyed_homes, self.pool, self.rules)

    @cached_property
    def candidates(self) -> DataFrame:
        """The pool's archetypes, numbered within each candidate group."""
        return number_candidates(candidate_groups(self.pool, self.rules))

    @cached_property
    def assignment(self) -> DataFrame:
        """The keyed homes, each with its sampled archetype."""
        return sample_candidates(
            *run_concurrently(
                self.spark, lambda: self.matches, lambda: self.candidates
            ),
            self.seed
        )

    def assignment_of(self, homes_df: DataFrame) -> DataFrame:
        """Assign archetypes to the given home summaries instead of the study's own."""
        return sample_candidates(
            match_tiers(with_match_keys(homes_df, self.rules), self.pool, self.rules),
            self.candidates,
            self.seed,
        )

    @cached_property
    def profiles(self) -> DataFrame:
        return read_profiles(self.spark, self.data_dir)

    def profiles_for(self, assignment_df: DataFrame) -> DataFrame:
        """Return at least the profiles used by ``assignment_df``. With one file per archetype, read only those."""
        if has_profile_table(self.spark, self.data_dir):
            return self.profiles
        selected_ids_df = assignment_df.select("selected_bldg_id").dropna().distinct()
        return read_profiles(
            self.spark,
            self.data_dir,
            [bldg_id for (bldg_id,) in selected_ids_df.collect()],
        )

    @cached_property
    def model(self) -> DataFrame:
        """The modelled load of each ZIP."""
        return self.model_of(self.assignment)

    def model_of(self, assignment_df: DataFrame) -> DataFrame:
        """Compute the modelled load for the given assignment."""
        return estimate_zone_load(assignment_df, self.profiles_for(assignment_df))

    @cached_property
    def readings(self) -> DataFrame:
        raw_df = read_table(self.spark, self.data_dir, "meter_readings")
        return filter_labels(
            repair_readings(raw_df) if self.repair_meters else raw_df, "zip", self.zips
        )

    @cached_property
    def metered(self) -> DataFrame:
        """The metered load of each ZIP, pivoted to one column per year."""
        return pivot_by_year(self.readings, self.years, self.baseline_years)

    @cached_property
    def comparison(self) -> DataFrame:
        """Metered and modelled load side by side."""
        return compare(
            *run_concurrently(self.spark, lambda: self.metered, lambda: self.model)
        )
