"""Reports over arrival records: volumes by calendar, port, airline, age, visa and state.

Counts of distinct record ids are taken by first making (group, cicid) pairs distinct,
which Spark hashes on both columns: a port holding a large share of rows is spread over
many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions import is_missing, iso_week_year, sas_date, whole_number_text
from starhouse.operators.latest import dealt_by
from starhouse.plans.warehouse import build_arrival_dates, build_fact
from starhouse.sources.raw import read_raw

# DuckDB text of the SAS arrival date, shared by the reference queries below.
SAS_ARRDATE = (
    "(CASE WHEN isnan(arrdate) THEN NULL "
    "ELSE DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END)"
)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return build_fact(read_raw(spark, folder, "arrivals"))


def arrivals_by_year_quarter_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per arrival year, quarter and visa category, through the date dimension.

    Rows are counted per date and visa first, so only these counts meet the dimension, which
    holds one row per distinct date.
    """
    fact = _fact(spark, folder)
    dates = build_arrival_dates(fact)
    daily = fact.groupBy("arrive_date", "visa").agg(F.count(F.lit(1)).alias("arrivals"))
    return (
        daily.join(dates, daily["arrive_date"] == dates["arrival_date"], "inner")
        .groupBy("arrival_year", "arrival_season", "visa")
        .agg(F.sum("arrivals").alias("arrivals"))
    )


ARRIVALS_BY_YEAR_QUARTER_VISA_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS arrival_year, CAST(quarter(d) AS INTEGER) AS arrival_season,
       CASE WHEN isnan(i94visa) THEN NULL ELSE i94visa END AS visa, count(*) AS arrivals
FROM (SELECT {SAS_ARRDATE} AS d, i94visa FROM arrivals) WHERE d IS NOT NULL
GROUP BY ALL
"""


def arrivals_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows over all 16 groupings of year, month, visa and mode.

    Rows are first counted at the finest grain, so the cube's 16-fold expansion runs over
    those counts instead of over every fact row. ``grouping_level`` has bit 3 for year,
    2 for month, 1 for visa and 0 for mode, set when that dimension is rolled up.
    """
    fact = _fact(spark, folder)
    fine = (
        fact.select(
            F.year("arrive_date").alias("arrival_year"),
            F.month("arrive_date").alias("arrival_month"),
            "visa",
            "mode",
        )
        .groupBy("arrival_year", "arrival_month", "visa", "mode")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        fine.cube("arrival_year", "arrival_month", "visa", "mode")
        .agg(F.grouping_id().cast("int").alias("grouping_level"), F.sum("n").alias("arrivals"))
        .select("arrival_year", "arrival_month", "visa", "mode", "grouping_level", "arrivals")
    )


ARRIVALS_CUBE_SQL = f"""
SELECT CAST(y AS INTEGER) AS arrival_year, CAST(m AS INTEGER) AS arrival_month, visa, mode,
       CAST(grouping(y, m, visa, mode) AS INTEGER) AS grouping_level, count(*) AS arrivals
FROM (SELECT year({SAS_ARRDATE}) AS y, month({SAS_ARRDATE}) AS m,
             CASE WHEN isnan(i94visa) THEN NULL ELSE i94visa END AS visa,
             CASE WHEN isnan(i94mode) THEN NULL ELSE i94mode END AS mode FROM arrivals)
GROUP BY CUBE (y, m, visa, mode)
"""


def top_ports_by_month(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` ports per arrival month by distinct record ids, ties by port code."""
    a = read_raw(spark, folder, "arrivals")
    d = sas_date(F.col("arrdate"))
    counts = (
        a.select(
            F.year(d).alias("arrival_year"),
            F.month(d).alias("arrival_month"),
            F.col("i94port").alias("airport_code"),
            "cicid",
        )
        .filter(F.col("arrival_year").isNotNull() & F.col("airport_code").isNotNull())
        .groupBy("arrival_year", "arrival_month", "airport_code")
        .agg(F.count_distinct("cicid").alias("arrivals"))
    )
    w = Window.partitionBy("arrival_year", "arrival_month").orderBy(
        F.col("arrivals").desc(), F.col("airport_code").asc()
    )
    return (
        counts.withColumn("port_rank", F.row_number().over(w))
        .filter(F.col("port_rank") <= top)
        .select("arrival_year", "arrival_month", F.col("port_rank").cast("int"), "airport_code", "arrivals")
    )


TOP_PORTS_BY_MONTH_SQL = f"""
SELECT arrival_year, arrival_month, port_rank, airport_code, arrivals FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY arrival_year, arrival_month
                               ORDER BY arrivals DESC, airport_code) AS INTEGER) AS port_rank
  FROM (SELECT CAST(year({SAS_ARRDATE}) AS INTEGER) AS arrival_year,
               CAST(month({SAS_ARRDATE}) AS INTEGER) AS arrival_month,
               i94port AS airport_code, count(DISTINCT cicid) AS arrivals
        FROM arrivals WHERE {SAS_ARRDATE} IS NOT NULL AND i94port IS NOT NULL
        GROUP BY ALL))
WHERE port_rank <= 10
"""


def daily_arrivals_rolling(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Fact rows per calendar day, every day from first to last, with a trailing total.

    The trailing total is computed without a global window: each day's count is sent to
    itself and the ``days - 1`` following days and summed there, which is an ordinary
    grouped aggregate. The calendar is one row per day of the span, not per fact row.
    """
    fact = _fact(spark, folder)
    daily = (
        fact.filter(F.col("arrive_date").isNotNull())
        .groupBy("arrive_date")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    calendar = daily.agg(
        F.min("arrive_date").alias("lo"), F.max("arrive_date").alias("hi")
    ).select(F.explode(F.sequence("lo", "hi")).alias("arrival_date"))
    spread = (
        daily.select(
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.lit(days - 1)),
                    lambda k: F.struct(
                        F.date_add("arrive_date", k).alias("arrival_date"),
                        F.col("arrivals").alias("n"),
                    ),
                )
            ).alias("s")
        )
        .select("s.*")
        .groupBy("arrival_date")
        .agg(F.sum("n").alias("arrivals_7d"))
    )
    return (
        calendar.join(daily.withColumnRenamed("arrive_date", "arrival_date"), "arrival_date", "left")
        .join(spread, "arrival_date", "left")
        .select(
            "arrival_date",
            F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
            F.coalesce("arrivals_7d", F.lit(0)).cast("long").alias("arrivals_7d"),
        )
    )


DAILY_ARRIVALS_ROLLING_SQL = f"""
WITH d AS (SELECT {SAS_ARRDATE} AS day FROM arrivals),
daily AS (SELECT day, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily)
SELECT cal.day AS arrival_date, coalesce(daily.n, 0) AS arrivals,
       CAST(coalesce((SELECT sum(n) FROM daily x WHERE x.day BETWEEN cal.day - 6 AND cal.day), 0) AS BIGINT) AS arrivals_7d
FROM cal LEFT JOIN daily ON cal.day = daily.day
"""


def arrivals_by_week_and_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per ISO week-year, ISO week and weekday (Monday 1 to Sunday 7)."""
    d = F.col("arrive_date")
    return (
        _fact(spark, folder)
        .filter(d.isNotNull())
        .select(
            iso_week_year(d).alias("iso_year"),
            F.weekofyear(d).alias("iso_week"),
            (F.weekday(d) + 1).alias("weekday"),
        )
        .groupBy("iso_year", "iso_week", "weekday")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


ARRIVALS_BY_WEEK_AND_WEEKDAY_SQL = f"""
SELECT CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS arrivals
FROM (SELECT {SAS_ARRDATE} AS d FROM arrivals) WHERE d IS NOT NULL GROUP BY ALL
"""


def airline_port_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records and distinct flight numbers per airline and port."""
    a = read_raw(spark, folder, "arrivals").filter(F.col("airline").isNotNull())
    return a.groupBy("airline", F.col("i94port").alias("airport_code")).agg(
        F.count_distinct("cicid").alias("arrivals"),
        F.count_distinct("fltno").alias("flights"),
    )


AIRLINE_PORT_VOLUME_SQL = """
SELECT airline, i94port AS airport_code, count(DISTINCT cicid) AS arrivals,
       count(DISTINCT fltno) AS flights
FROM arrivals WHERE airline IS NOT NULL GROUP BY ALL
"""


def age_band() -> Column:
    """The ten-year age band of an arrival row: 0, 10, 20 and so on."""
    age = F.nanvl("i94bir", F.lit(None).cast("double"))
    return F.when(age >= 0, (F.floor(age / 10) * 10).cast("int"))


def age_band_gender_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per ten-year age band and gender, with the share of all records."""
    a = read_raw(spark, folder, "arrivals")
    pairs = a.select(age_band().alias("age_band"), "gender", "cicid")
    counts = pairs.groupBy("age_band", "gender").agg(F.count_distinct("cicid").alias("arrivals"))
    total = a.agg(F.count_distinct("cicid").alias("_total"))
    # ``total`` is one row, so broadcasting it is bounded.
    return counts.crossJoin(F.broadcast(total)).select(
        "age_band", "gender", "arrivals", (F.col("arrivals") / F.col("_total")).alias("share")
    )


AGE_BAND_GENDER_MIX_SQL = """
WITH b AS (SELECT CASE WHEN i94bir >= 0 AND NOT isnan(i94bir)
                       THEN CAST(floor(i94bir / 10) * 10 AS INTEGER) END AS age_band,
                  gender, cicid FROM arrivals)
SELECT age_band, gender, count(DISTINCT cicid) AS arrivals,
       count(DISTINCT cicid) / (SELECT count(DISTINCT cicid) FROM arrivals) AS share
FROM b GROUP BY ALL
"""


def visa_type_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per residence country and visa type, with the type's share."""
    a = read_raw(spark, folder, "arrivals").filter(F.col("i94res").isNotNull())
    mix = a.groupBy(
        F.col("i94res").alias("origin_country_code"), F.col("visatype").alias("visa_type")
    ).agg(F.count_distinct("cicid").alias("arrivals"))
    per_country = a.groupBy(F.col("i94res").alias("origin_country_code")).agg(
        F.count_distinct("cicid").alias("_country")
    )
    return mix.join(per_country, "origin_country_code").select(
        "origin_country_code", "visa_type", "arrivals",
        (F.col("arrivals") / F.col("_country")).alias("share"),
    )


VISA_TYPE_MIX_BY_COUNTRY_SQL = """
WITH m AS (SELECT i94res, visatype, count(DISTINCT cicid) AS arrivals FROM arrivals
           WHERE i94res IS NOT NULL GROUP BY ALL),
c AS (SELECT i94res, count(DISTINCT cicid) AS n FROM arrivals WHERE i94res IS NOT NULL GROUP BY ALL)
SELECT m.i94res AS origin_country_code, visatype AS visa_type, arrivals, arrivals / n AS share
FROM m JOIN c ON m.i94res IS NOT DISTINCT FROM c.i94res
"""


def arrivals_per_port(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per port code, NULL its own group."""
    return read_raw(spark, folder, "arrivals").groupBy("i94port").agg(
        F.count(F.lit(1)).alias("rows")
    )


ARRIVALS_PER_PORT_SQL = "SELECT i94port, count(*) AS rows FROM arrivals GROUP BY i94port"


def approx_distinct_travellers_by_port(
    spark: SparkSession, folder: str, relative_error: float = 0.01
) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct admission numbers per port.

    The sketch is a fixed-size buffer per group, merged after a partial aggregate, so the
    cost does not grow with the number of distinct travellers.
    """
    a = read_raw(spark, folder, "arrivals")
    adm = F.when(~is_missing(F.col("admnum")), F.col("admnum"))
    return a.groupBy(F.col("i94port").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(adm, relative_error).alias("approx_travellers"),
    )


def approx_heavy_hitter_ports(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Ports holding at least ``share`` of all rows.

    Per-port counts are a partial-plus-final aggregate, so each task sends one counter per
    port it saw; the counts are therefore exact, well inside the allowed error. The total
    is one row.
    """
    a = read_raw(spark, folder, "arrivals").select("i94port")
    counts = a.groupBy(F.col("i94port").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    total = a.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.filter(F.col("airport_code").isNotNull())
        .crossJoin(F.broadcast(total))
        .filter(F.col("approx_rows") >= F.lit(share) * F.col("_n"))
        .select("airport_code", "approx_rows")
    )


def arrivals_per_capita_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per intended state against state population from city demographics.

    A city's population is the largest ``Total_Population`` among its group rows, so the
    per-group rows are not summed over.
    """
    demo = read_raw(spark, folder, "city_demographics")
    population = (
        demo.groupBy("State_Code", "City")
        .agg(F.max("Total_Population").alias("p"))
        .groupBy(F.col("State_Code").alias("state_code"))
        .agg(F.sum("p").alias("population"))
    )
    arrivals = (
        read_raw(spark, folder, "arrivals")
        .groupBy(F.col("i94addr").alias("state_code"))
        .agg(F.count_distinct("cicid").alias("arrivals"))
    )
    return population.join(arrivals, "state_code", "left").select(
        "state_code",
        F.col("population").cast("long"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        F.when(F.col("population") != 0,
               F.coalesce("arrivals", F.lit(0)) * 100000 / F.col("population")).alias("per_100k"),
    )


ARRIVALS_PER_CAPITA_BY_STATE_SQL = """
WITH city AS (SELECT State_Code, City, max(Total_Population) AS p FROM city_demographics GROUP BY ALL),
pop AS (SELECT State_Code AS state_code, sum(p) AS population FROM city GROUP BY ALL),
arr AS (SELECT i94addr AS state_code, count(DISTINCT cicid) AS arrivals FROM arrivals GROUP BY ALL)
SELECT pop.state_code, CAST(population AS BIGINT) AS population, coalesce(arrivals, 0) AS arrivals,
       CASE WHEN population <> 0 THEN coalesce(arrivals, 0) * 100000 / population END AS per_100k
FROM pop LEFT JOIN arr ON pop.state_code = arr.state_code
"""


def monthly_arrivals_report(spark: SparkSession, folder: str, countries: int = 20, ports: int = 10) -> DataFrame:
    """Distinct arrival records per month in seven sections: total, country, visa type, travel
    mode, age group, state, and leading ports of each leading country.

    ``countries`` and ``ports`` are how many leading ones a month and a country show; ties go
    to the code first in text order. One pass counts all sections; the rankings then see only
    counts, at most one per month, country and port.

    A record counts once for each value it has, at the first row that holds it. All rows of a
    record are in one task, which sorts them. Nearly every record is distinct, so a task that
    gathered distinct ones per section would hold its part of the table seven times.
    """
    a = read_raw(spark, folder, "arrivals")
    sections = {
        "total": [], "country": ["country"], "country_port": ["country", "port"],  # found in one sort
        "visa_type": ["visa_type"], "mode": ["mode"], "age_group": ["age_group"], "state": ["state"],
    }
    rows = a.select(
        F.trunc(sas_date("arrdate"), "month").alias("arrival_month"), "cicid",
        whole_number_text(F.col("i94res")).alias("country"), F.col("visatype").alias("visa_type"),
        whole_number_text(F.col("i94mode")).alias("mode"), age_band().cast("string").alias("age_group"),
        F.col("i94addr").alias("state"), F.col("i94port").alias("port"),
    ).filter("arrival_month IS NOT NULL").withColumn("_hash", F.xxhash64("arrival_month", "cicid"))

    def entry(section: str, values: list[str]) -> Column:
        others = [c for c in ("country", "port", "visa_type") if c not in values]
        same = Window.partitionBy("_hash", "arrival_month", "cicid", *values).orderBy(*others)
        return F.struct(
            F.lit(section).alias("section"), (F.col(values[0]) if values else F.lit("all")).alias("category"),
            (F.col("port") if "port" in values else F.lit(None).cast("string")).alias("port"),
            ((F.row_number().over(same) == 1) & F.col("cicid").isNotNull()).alias("first"),
        )

    counts = (
        dealt_by(rows, ["_hash"])
        .withColumn("entries", F.array(*[entry(*s) for s in sections.items()]))
        .select("arrival_month", F.inline("entries"))
        .groupBy("arrival_month", "section", "category", "port")
        .agg(F.count_if("first").alias("arrivals"))
    )
    by_country = F.col("section").isin("country", "country_port")
    of_country = Window.partitionBy("arrival_month", by_country, "category")
    rank_country = Window.partitionBy("arrival_month", by_country).orderBy(
        F.col("country_arrivals").desc(), F.col("category").asc_nulls_last()
    )
    rank_port = Window.partitionBy("arrival_month", "section", "category").orderBy(
        F.col("arrivals").desc(), F.col("port").asc_nulls_last()
    )
    return (
        counts.withColumn("country_arrivals", F.max(F.when(F.col("section") == "country", F.col("arrivals"))).over(of_country))
        .withColumns({"country_rank": F.dense_rank().over(rank_country), "port_rank": F.row_number().over(rank_port)})
        .filter(~by_country | ((F.col("country_rank") <= countries) & (F.col("port_rank") <= ports)))
        .select("arrival_month", "section", "category", "port", "arrivals")
    )


_SECTIONS = """
  SELECT m, cicid, 'total' AS section, 'all' AS category, NULL AS port FROM a
  UNION ALL SELECT m, cicid, 'country', CAST(CAST(i94res AS BIGINT) AS VARCHAR), NULL FROM a
  UNION ALL SELECT m, cicid, 'visa_type', visatype, NULL FROM a
  UNION ALL SELECT m, cicid, 'mode', CAST(CAST(i94mode AS BIGINT) AS VARCHAR), NULL FROM a
  UNION ALL SELECT m, cicid, 'age_group', CASE WHEN i94bir >= 0 THEN CAST(CAST(floor(i94bir / 10) * 10 AS INTEGER) AS VARCHAR) END, NULL FROM a
  UNION ALL SELECT m, cicid, 'state', i94addr, NULL FROM a
"""

MONTHLY_ARRIVALS_REPORT_SQL = f"""
WITH a AS (SELECT *, CAST(date_trunc('month', {SAS_ARRDATE}) AS DATE) AS m FROM arrivals WHERE m IS NOT NULL),
counts AS (SELECT m, section, category, port, count(DISTINCT cicid) AS arrivals FROM ({_SECTIONS}) GROUP BY ALL),
top_countries AS (
  SELECT * FROM counts WHERE section = 'country'
  QUALIFY row_number() OVER (PARTITION BY m ORDER BY arrivals DESC, category) <= 20),
ports AS (
  SELECT a.m, category, i94port, count(DISTINCT cicid) AS arrivals
  FROM a JOIN top_countries t ON a.m = t.m AND CAST(CAST(i94res AS BIGINT) AS VARCHAR) = category GROUP BY a.m, category, i94port
  QUALIFY row_number() OVER (PARTITION BY a.m, category ORDER BY count(DISTINCT cicid) DESC, i94port) <= 10)
SELECT m AS arrival_month, section, category, port, arrivals FROM counts WHERE section <> 'country'
UNION ALL SELECT m, section, category, port, arrivals FROM top_countries
UNION ALL SELECT m, 'country_port', category, i94port, arrivals FROM ports
"""
