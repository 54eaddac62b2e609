"""One vocabulary for properties, countries, events and partners across all sources."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Other names of a property, lower case.
PROPERTY_NAMES = {"courtline media": "courtline", "fanbench network": "fanbench"}
PLACEMENT_NAMES = {"display": "banner"}
EVENTS = ("served", "pageView", "videoEmbed")

# The country column of each source that has one with codes.
COUNTRY_COLUMNS = {"events": "country", "ssp": "country_code", "partner_reports": "geo"}


def country_codes(spark: SparkSession) -> DataFrame:
    """Every ISO 3166-1 code of two or three letters (``code``) with its two-letter code (``alpha2``), as the JVM lists them."""
    locale = spark.sparkContext._jvm.java.util.Locale
    rows = [(code, two) for two in locale.getISOCountries() for code in (two, locale("", two).getISO3Country())]
    return spark.createDataFrame(rows, "code string, alpha2 string")


def renamed(column: str, names: dict[str, str]) -> Column:
    """The column in lower case, with other names of a thing replaced."""
    low = F.lower(column)
    return reduce(lambda out, name: out.when(low == name, names[name]), names, F.when(low.isNull(), None)).otherwise(low)


def event_name(column: str = "event") -> Column:
    """The known spelling of an event written with other case or underscores; other events as they are."""
    plain = F.lower(F.replace(F.col(column), F.lit("_"), F.lit("")))
    return F.coalesce(*[F.when(plain == name.lower(), name) for name in EVENTS], F.col(column))


def with_country_code(rows: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """``column`` as a two-letter code, NULL where it is no ISO code; ``codes`` has a few hundred rows."""
    found = rows.join(F.broadcast(codes), F.upper(column) == F.col("code"), "left")
    return found.withColumn(column, F.col("alpha2")).select(*rows.columns)


def conformed(inputs, codes: DataFrame):
    """The ledger's inputs in one vocabulary; the sources themselves stay as they are."""
    events = inputs.events.withColumns(
        {"organization_id": renamed("organization_id", PROPERTY_NAMES), "event": event_name(), "paying_entity": F.lower("paying_entity")}
    )
    ssp = inputs.ssp.withColumns(
        {
            "publisher_id": renamed("publisher_id", PROPERTY_NAMES),
            "placement_type": renamed("placement_type", PLACEMENT_NAMES),
            "site_type": F.lower("site_type"),
        }
    )
    reports = inputs.partner_reports.withColumns(
        {"property_code": renamed("property_code", PROPERTY_NAMES), "partner_name": F.lower("partner_name")}
    )
    return replace(
        inputs,
        events=with_country_code(events, COUNTRY_COLUMNS["events"], codes),
        ssp=with_country_code(ssp, COUNTRY_COLUMNS["ssp"], codes),
        partner_reports=with_country_code(reports, COUNTRY_COLUMNS["partner_reports"], codes),
        syndication=inputs.syndication.withColumn("content_property", renamed("content_property", PROPERTY_NAMES)),
    )


def unknown_countries(inputs, codes: DataFrame) -> DataFrame:
    """Each country value without an ISO code: source, country and its number of rows."""
    counts = [
        getattr(inputs, source).groupBy(F.col(column).alias("country")).agg(F.count(F.lit(1)).alias("row_count")).withColumn("source", F.lit(source))
        for source, column in COUNTRY_COLUMNS.items()
    ]
    values = reduce(DataFrame.unionByName, counts).filter(F.col("country").isNotNull())
    return values.join(F.broadcast(codes), F.upper("country") == F.col("code"), "left_anti").select("source", "country", "row_count")
