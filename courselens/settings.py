"""Per-institution configuration: rating rules, site branding and size limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RatingRules:
    """Rules for computing ratings from grades and surveys.

    Attributes:
        grade_points: the grade points for A, B, C, D and F.
        answer_weights: the weights of Excellent, Very Good, Good, Fair and Poor in a survey score.
        tier_percentiles: the peer percentile thresholds for tier B and tier A.
        unnamed_instructor: the placeholder name for survey rows with no instructor; None drops those rows.
    """

    grade_points: tuple[float, float, float, float, float] = (4, 3, 2, 1, 0)
    answer_weights: tuple[float, float, float, float, float] = (
        1.0,
        0.8,
        0.6,
        0.35,
        0.0,
    )
    tier_percentiles: tuple[int, int] = (30, 60)
    unnamed_instructor: str | None = "nan"

    def __post_init__(self) -> None:
        for name in ("grade_points", "answer_weights"):
            if len(getattr(self, name)) != 5 or not any(getattr(self, name)):
                raise ValueError(f"{name} takes five numbers, not all of them zero")
        lower, upper = self.tier_percentiles
        if not (
            isinstance(lower, int)
            and isinstance(upper, int)
            and 0 <= lower < upper <= 100
        ):
            raise ValueError(
                "tier_percentiles takes two ascending whole percentages, such as (30, 60)"
            )


@dataclass(frozen=True)
class Site:
    """Base URL, school name and display name of the published site."""

    base_url: str = "https://ratings.example/"
    school: str = "Example U"
    name: str = "Course Ratings"


DEFAULT_RULES = RatingRules()
DEFAULT_SITE = Site()


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size threshold above which work is split. The Spark config key in ``setting`` overrides the default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the effective limit for the session."""
        return int(spark.conf.get(self.setting, str(self.default)))


MAX_GROUP_ROWS = ConfigurableLimit("spark.courselens.maxGroupRows", 200_000)
MAX_TASK_ROWS = ConfigurableLimit("spark.courselens.maxTaskRows", 1_000_000)
MAX_BROADCAST_BYTES = ConfigurableLimit(
    "spark.courselens.maxBroadcastBytes", 32 * 2**20
)
MAX_FILE_BYTES = ConfigurableLimit("spark.courselens.maxFileBytes", 8 * 2**20)
MAX_SHARD_ENTRIES = ConfigurableLimit("spark.courselens.maxShardEntries", 20_000)
MAX_MANIFEST_ENTRIES = ConfigurableLimit("spark.courselens.maxManifestEntries", 1000)
LOOKUP_GROUP_ROWS = ConfigurableLimit("spark.courselens.lookupGroupRows", 20_000)
MAX_BATCH_BYTES = ConfigurableLimit("spark.courselens.maxBatchBytes", 256 * 2**30)
MAX_RETAINED_POLLS = ConfigurableLimit("spark.courselens.rememberedPolls", 10_000)
SHUFFLE_PARTITIONS = ConfigurableLimit("spark.sql.shuffle.partitions", 200)
