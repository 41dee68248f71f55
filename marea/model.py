"""The data model: three yearly indicators, their fact tables and five series.

One specification per indicator and per series lets a single load path and a
single aggregate path serve all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Indicator:
    key: str  # measure column of the fact table, also the indicator's name
    table: str  # stored fact table
    api_name: str  # name the read service uses for the table
    header: str  # measure header of the delivered feed, after repair
    snapshot_column: str  # measure column of the comma-separated snapshot

    @property
    def schema(self) -> T.StructType:
        return fact_schema(self.key)


# The three delivered indicators: measure name, fact table, read-service
# table name, feed header (with the accent repaired) and snapshot column.
LABOUR = Indicator(
    "occupazione", "labour_facts", "occupazione",
    "Variazione percentuale unità di lavoro della pesca", "Valore_lavoro",
)
PRODUCTIVITY = Indicator(
    "produttivita", "productivity_facts", "produttivita",
    "Produttività in migliaia di euro", "Valore_produttivita",
)
VALUE_ADDED = Indicator(
    "importanza_economica", "value_added_facts", "economia",
    "Percentuale valore aggiunto pesca-piscicoltura-servizi", "Valore_aggiunto",
)
INDICATORS = (LABOUR, PRODUCTIVITY, VALUE_ADDED)
BY_KEY = {i.key: i for i in INDICATORS}
BY_TABLE = {i.table: i for i in INDICATORS}
BY_API_NAME = {i.api_name: i for i in INDICATORS}

DIMENSION = "territory"
DIMENSION_API_NAME = "regioni"

TERRITORY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("nome", T.StringType(), True),
    T.StructField("area_geografica", T.StringType(), True),
    T.StructField("codice", T.StringType(), True),
])


def fact_schema(measure: str) -> T.StructType:
    return T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("anno", T.IntegerType(), False),
        T.StructField("regione_id", T.LongType(), False),
        T.StructField(measure, T.DoubleType(), True),
    ])


@dataclass(frozen=True)
class Series:
    name: str
    indicator: Indicator
    by_area: bool
    how: str  # "sum" or "mean"

    @property
    def keys(self) -> tuple[str, ...]:
        return ("anno", "area_geografica") if self.by_area else ("anno",)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, self.indicator.key)

    @property
    def table(self) -> str:
        """Where a warehouse stores the series."""
        return f"series/{self.name}"

    @property
    def schema(self) -> T.StructType:
        types = {"anno": T.IntegerType(), "area_geografica": T.StringType()}
        return T.StructType([T.StructField(c, types.get(c, T.DoubleType()), True) for c in self.columns])


PRODUCTIVITY_BY_AREA = Series("productivity_by_area", PRODUCTIVITY, True, "sum")
PRODUCTIVITY_NATIONAL = Series("productivity_national", PRODUCTIVITY, False, "sum")
VALUE_ADDED_BY_AREA = Series("value_added_by_area", VALUE_ADDED, True, "mean")
EMPLOYMENT_NATIONAL = Series("employment_national", LABOUR, False, "mean")
EMPLOYMENT_BY_AREA = Series("employment_by_area", LABOUR, True, "mean")
SERIES = (
    PRODUCTIVITY_BY_AREA, PRODUCTIVITY_NATIONAL, VALUE_ADDED_BY_AREA,
    EMPLOYMENT_NATIONAL, EMPLOYMENT_BY_AREA,
)
SERIES_BY_NAME = {s.name: s for s in SERIES}

# Read-service paths: full fact-table paths, series paths and the raw-table path.
FULL_TABLE_PATHS = {"/produttivita": PRODUCTIVITY, "/occupazione": LABOUR, "/economia": VALUE_ADDED}
SERIES_PATHS = {
    "/prod_aree": PRODUCTIVITY_BY_AREA,
    "/prod_totale": PRODUCTIVITY_NATIONAL,
    "/media_valore_aggiunto": VALUE_ADDED_BY_AREA,
    "/media_variazione_occupazione_nazionale": EMPLOYMENT_NATIONAL,
    "/media_variazione_occupazione_aree": EMPLOYMENT_BY_AREA,
}
RAW_TABLE_PATH = "/dati_brutti"
DEFAULT_RAW_TABLE = "economia"
KNOWN_PATHS = (*FULL_TABLE_PATHS, *SERIES_PATHS, RAW_TABLE_PATH)
