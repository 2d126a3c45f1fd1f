"""Access to the source tables in a directory and the common DataFrames derived from them."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from marketpanel import model
from marketpanel.plans import marts, star
from marketpanel.runtime.scratch import materialize, new_scratch_path
from marketpanel.runtime.threads import run_concurrently
from marketpanel.sources import tables
from marketpanel.sources.exports import Exports
from marketpanel.sources.warehouse import Warehouse


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))


class Dataset:
    """Builds DataFrames directly from the source tables, without a persisted warehouse.

    Tables are opened on first use. Everything up to the marts is a single lazy plan, so a job
    scans the observations and the population once and reads only the columns it needs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def open(self, *names: str) -> list[DataFrame]:
        missing = [name for name in names if name not in self._opened]
        read_tasks = (
            partial(tables.read_source, self._spark, self._data_dir, name)
            for name in missing
        )
        self._opened.update(zip(missing, run_concurrently(self._spark, *read_tasks)))
        return [self._opened[name] for name in names]

    def table(self, name: str) -> DataFrame:
        return self.open(name)[0]

    @cached_property
    def exports(self) -> Exports:
        return Exports(self.table(tables.EXPORT_LINES))

    @cached_property
    def coffee_sources(self) -> star.Sources:
        """The source tables, excluding population."""
        return star.Sources(
            *self.open(tables.OBSERVATIONS, tables.REGISTER, tables.RULES)
        )

    @cached_property
    def sources(self) -> star.Sources:
        *other_sources, wide_population = self.open(*tables.LOAD_INPUTS)
        return star.Sources(
            *other_sources, tables.parse_population_lines(wide_population)
        )

    @cached_property
    def resolution(self) -> DataFrame:
        return star.resolve_names(self.coffee_sources)

    @cached_property
    def countries(self) -> DataFrame:
        """The valid register entries, equivalent to the country dimension when joined to facts."""
        return star.filter_accepted(
            star.validate_register_entries(self.table(tables.REGISTER))
        )

    @cached_property
    def coffee(self) -> DataFrame:
        """The supply and demand facts, joined to the country dimension."""
        return star.build_accepted_coffee_facts(
            self.coffee_sources, self.countries, [*model.MEASURES.values()]
        )

    @cached_property
    def consumption(self) -> DataFrame:
        """Like ``coffee``, but with only the consumption and production measures most jobs need."""
        measures = ["domestic_consumption_kg", "production_kg"]
        return star.build_accepted_coffee_facts(
            self.coffee_sources, self.countries, measures
        )

    @cached_property
    def population(self) -> DataFrame:
        return star.build_population_series(
            tables.merge_population_lines(self.table(tables.POPULATION))
        )

    @cached_property
    def per_person(self) -> DataFrame:
        self.open(*tables.LOAD_INPUTS)
        return marts.consumption_per_capita(self.consumption, self.population)

    @cached_property
    def standings(self) -> DataFrame:
        return materialize(marts.get_latest_metrics(self.per_person))

    @cached_property
    def markets(self) -> DataFrame:
        return marts.market_scorecard(self.standings, "per_capita_growth_5y")
