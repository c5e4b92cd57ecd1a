"""Unplanned maintenance jobs enriched from the work-order schema.

The seven dimension tables are small and fixed; they are first folded into
two lookups - the asset's place (asset -> base -> structure -> subsystem ->
system, and the base's location) and the work order's context (type and
line) - and each lookup is broadcast only after its size is checked. The
growing fact table is then joined once per lookup, never reshuffled per
dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.parsing import day_first_date, month_label, quantity

HOUR = 3_600_000_000  # microseconds


def asset_places(assets: DataFrame, base: DataFrame, structures: DataFrame,
                 subsystems: DataFrame, systems: DataFrame,
                 locations: DataFrame) -> DataFrame:
    """One row per fully linked asset: structure name and tag, the place's
    location and code, system and subsystem names. Inner joins: a NULL or
    dangling key drops the asset."""
    a = assets.select(F.col("id").alias("_asset"), F.col("fk_base").alias("_base"))
    b = base.select(F.col("id").alias("_base"), F.col("fk_structure").alias("_structure"),
                    F.col("fk_location").alias("_place"))
    s = structures.select(F.col("id").alias("_structure"), F.col("fk_subsystem").alias("_subsystem"),
                          "name", "tag")
    sub = subsystems.select(F.col("id").alias("_subsystem"), F.col("fk_system").alias("_system"),
                            F.col("name").alias("subsistema"))
    sy = systems.select(F.col("id").alias("_system"), F.col("name").alias("sistema"))
    place = locations.select(F.col("id").alias("_place"), "location", "location_code")
    return (a.join(b, "_base").join(s, "_structure").join(sub, "_subsystem")
            .join(sy, "_system").join(place, "_place")
            .select("_asset", "name", "tag", "location", "location_code", "sistema", "subsistema"))


def work_order_context(work_orders: DataFrame, classifiers: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """One row per work order with a known type and line: the classifier
    name (any group) and the line's location name."""
    wo = work_orders.select(F.col("id").alias("_wo"), F.col("fkc_work_order_type").alias("_type"),
                            F.col("fk_line").alias("_line"))
    cls = classifiers.select(F.col("id").alias("_type"), F.col("name").alias("Categoria"))
    line = locations.select(F.col("id").alias("_line"), F.col("location").alias("linea"))
    return (wo.join(cls, "_type")
            .join(line, "_line")
            .select("_wo", "Categoria", "linea"))


def enrich_unplanned(unplanned: DataFrame, work_orders: DataFrame,
                     classifiers: DataFrame, assets: DataFrame, base: DataFrame,
                     structures: DataFrame, locations: DataFrame,
                     subsystems: DataFrame, systems: DataFrame) -> DataFrame:
    """Every unplanned job that links through all nine tables, with line,
    structure, place, category, system and subsystem (unordered)."""
    places = asset_places(assets, base, structures, subsystems, systems, locations)
    orders = work_order_context(work_orders, classifiers, locations)
    jobs = unplanned.select("id", "fk_work_order", "fk_asset", "reported_at", "closed_at",
                            "description", "downtime_minutes", "status")
    enriched = (jobs.join(orders, jobs["fk_work_order"] == orders["_wo"])
                .join(places, jobs["fk_asset"] == places["_asset"]))
    return enriched.select("id", "fk_work_order", "fk_asset", "reported_at", "closed_at",
                           "description", "downtime_minutes", "status", "linea", "name", "tag",
                           "location", "location_code", "Categoria", "sistema", "subsistema")


def unplanned_work_orders(*tables: DataFrame) -> DataFrame:
    """:func:`enrich_unplanned` delivered in job id order."""
    return enrich_unplanned(*tables).orderBy("id")


def unplanned_counts(enriched: DataFrame) -> DataFrame:
    """Jobs, open jobs and downtime minutes per line, system and report month."""
    return (enriched.groupBy("linea", "sistema", month_label("reported_at").alias("mes"))
            .agg(F.count(F.lit(1)).alias("incidentes"),
                 F.count(F.when(F.col("closed_at").isNull(), 1)).alias("abiertas"),
                 F.coalesce(F.sum("downtime_minutes"), F.lit(0)).cast("long").alias("minutos_parada")))


def asset_availability(unplanned: DataFrame, assets: DataFrame) -> DataFrame:
    """Yearly availability of each asset that had unplanned stops.

    A stop lasts from its report to its closing; open jobs are none. Time that
    several stops of an asset cover counts once, and a stop across New Year
    counts in each year with its part there. ``cumple`` tells whether the asset
    was available for at least 99.5 % of the year.
    """
    def new_year(year):
        return F.unix_date(F.make_date(year, F.lit(1), F.lit(1))) * F.lit(24 * HOUR)

    def clock(column: str):
        """Microseconds on the wall clock, whatever the session's time zone."""
        seconds = F.date_part(F.lit("SECOND"), column) * 1_000_000
        return (F.unix_date(F.to_date(column)) * F.lit(24 * HOUR) + F.hour(column) * F.lit(HOUR).cast("long")
                + F.minute(column) * F.lit(HOUR // 60).cast("long") + seconds.cast("long"))

    start, end = clock("reported_at"), clock("closed_at")
    years = F.sequence(F.year("reported_at"), F.year("closed_at"))
    year = F.col("anio")
    stops = (unplanned.where("closed_at > reported_at and fk_asset is not null")
             .select(F.col("fk_asset").alias("asset_id"), start.alias("start"), end.alias("end"),
                     F.explode(years).alias("anio"))
             .withColumns({"start": F.greatest("start", new_year(year)),
                           "end": F.least("end", new_year(year + 1))})
             .where("end > start"))
    # Stops that start together are combined before they are sent on.
    stops = stops.groupBy("asset_id", "anio", "start").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("asset_id", "anio").orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1)
    # greatest() passes over the NULL of the first stop.
    fresh = F.col("end") - F.greatest("start", F.max("end").over(earlier))
    yearly = (stops.withColumn("stopped", F.greatest(fresh, F.lit(0)))
              .groupBy("asset_id", "anio")
              .agg(F.sum("n").alias("paradas"), F.sum("stopped").alias("stopped")))
    length = F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)),
                        F.make_date(year, F.lit(1), F.lit(1))) * F.lit(24 * HOUR)
    codes = assets.groupBy(F.col("id").alias("asset_id")).agg(F.min("code").alias("code"))
    return yearly.join(codes, "asset_id").select(
        "asset_id", "code", "anio", "paradas", (F.col("stopped") / HOUR).alias("horas_parada"),
        (100 * (1 - F.col("stopped") / length)).alias("disponibilidad"),
        (200 * F.col("stopped") <= length).alias("cumple"))


def line_name(column: str) -> Column:
    """A transport line by its bare name: ``Linea Roja`` and ``roja`` are one. NULL
    where there is none. No-break spaces at the ends go, too."""
    def stripped(text: Column) -> Column:
        return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")

    name = stripped(F.regexp_replace(F.lower(stripped(F.col(column))), "^linea ", ""))
    return F.when(~name.isin("", "nan"), name)


def line_upkeep_by_month(unplanned: DataFrame, work_orders: DataFrame, locations: DataFrame,
                         issues: DataFrame) -> DataFrame:
    """Failures and stopped time of each line and month beside the parts issued to it.

    A job belongs to the line of its work order; jobs and issues without a line
    are left out, and so are undated issues."""
    def zero(*columns: str) -> list[Column]:
        return [F.lit(0).alias(c) for c in columns]

    places = locations.select(F.col("id").alias("fk_line"), line_name("location").alias("linea"))
    orders = work_orders.select(F.col("id").alias("fk_work_order"), "fk_line").join(places, "fk_line")
    jobs = unplanned.join(orders, "fk_work_order").groupBy("linea", month_label("reported_at").alias("mes")).agg(
        F.count(F.lit(1)).alias("incidentes"), F.sum("downtime_minutes").alias("minutos_parada"))
    parts = issues.groupBy(line_name("linea").alias("linea"),
                           month_label(day_first_date("fecha_salida")).alias("mes")).agg(
        F.count(F.lit(1)).alias("salidas"), F.sum(quantity("cantidad")).alias("cantidad"),
        F.sum(quantity("total")).alias("valor"))
    both = jobs.select("*", *zero("salidas", "cantidad", "valor")).unionByName(
        parts.select("*", *zero("incidentes", "minutos_parada")))
    totals = {"incidentes": "long", "minutos_parada": "long", "salidas": "long", "cantidad": "double",
              "valor": "double"}
    return both.where("linea is not null and mes is not null").groupBy("linea", "mes").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in totals.items()])
