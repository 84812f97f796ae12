"""Run stages configured by properties, read from a file or set by ``spark-submit --properties-file``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pairsieve.plans import file_stages
from pairsieve.settings import (
    FILTERING_PROPERTY,
    NEIGHBORS_PROPERTY,
    STANDARD,
    Settings,
    SettingsError,
)

PROPERTY_PREFIX = "spark.myapp."

# Property names for each stage's paths (inputs first, output last) and for its settings.
STAGE_PATHS = {
    1: ("input.step1", "output.step1"),
    2: ("input.step2", "output.step2"),
    3: ("input.step3", "output.step3"),
    4: ("input.step1", "output.step3", "output.step4"),
}
STAGE_SETTINGS = {1: (FILTERING_PROPERTY,), 2: (), 3: (NEIGHBORS_PROPERTY,), 4: ()}


@dataclass(frozen=True)
class StageConfig:
    """The paths and settings for one stage."""

    stage: int
    paths: tuple[str, ...]
    settings: Settings

    @classmethod
    def from_properties(
        cls,
        stage: int,
        properties: Mapping[str, str | None],
        base_settings: Settings = STANDARD,
    ) -> StageConfig:
        """Build a config from unprefixed properties. Only this stage's are validated; others may be missing or invalid."""
        for name in STAGE_PATHS[stage]:
            if not properties.get(name):
                raise SettingsError(f"{PROPERTY_PREFIX}{name} is not set")
        paths = tuple(properties[name] for name in STAGE_PATHS[stage])
        return cls(
            stage,
            paths,
            base_settings.with_properties(properties, STAGE_SETTINGS[stage]),
        )

    def run(self, spark: SparkSession, strict: bool = False) -> None:
        if self.stage == 2:
            file_stages.preprocess_stage(spark, *self.paths, strict)
        else:
            stage_fn = {
                1: file_stages.filter_stage,
                3: file_stages.prune_stage,
                4: file_stages.report_stage,
            }[self.stage]
            stage_fn(spark, *self.paths, self.settings, strict)


def read_properties(spark: SparkSession, path: str | None = None) -> dict[str, str]:
    """Return the properties under ``PROPERTY_PREFIX`` with the prefix stripped. File values override session values."""
    properties = dict(spark.conf.getAll)
    if path:
        file_properties = getattr(spark._jvm, "java.util.Properties")()
        for [text] in spark.read.text(path, wholetext=True).collect():
            file_properties.load(getattr(spark._jvm, "java.io.StringReader")(text))
        properties.update(file_properties)
    return {
        name.removeprefix(PROPERTY_PREFIX): properties[name]
        for name in properties
        if name.startswith(PROPERTY_PREFIX)
    }


def run_from_properties(
    spark: SparkSession,
    properties: Mapping[str, str | None],
    stages: Iterable[int] = tuple(STAGE_PATHS),
    base_settings: Settings = STANDARD,
    strict: bool = False,
) -> None:
    """Validate all required properties, then run ``stages`` in order. ``base_settings`` supplies the remaining settings."""
    for config in [
        StageConfig.from_properties(stage, properties, base_settings)
        for stage in sorted(set(stages))
    ]:
        config.run(spark, strict)
