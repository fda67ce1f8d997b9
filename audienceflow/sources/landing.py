"""Readers for the landing feed and the typed view every job starts from.

Feed files bind by column name, never by position: a CSV is read with its
header and then projected by name, so a file whose columns come in another
order gives the same rows. Parquet binds by name on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audienceflow.functions.feed_columns import (
    amount_cents,
    blank_to_null,
    business_code,
    epoch_ms_to_day,
    iso_day,
)

# The 62 feed columns in the archive's order.
FEED_COLUMNS = (
    "event_type", "resource_type", "coupon_id", "product_id", "source",
    "jice_userid", "mac", "idfv", "idfa", "ip", "region_id", "city", "province",
    "country", "time", "net", "operator", "ap_name", "ap_mac", "os", "osv",
    "brand", "model", "cp", "md", "pl", "ct", "kw", "sourcetype",
    "shoulv_userid", "user_mobile", "user_birthday", "user_gender",
    "user_createtime", "user_employee", "user_source", "product_name",
    "businesstype", "ent_id", "ent_name", "store_id", "store_name",
    "active_id", "active_name", "coupon_from", "order_id", "verification_id",
    "resource_score", "service_score", "score", "openid", "user_type", "wxid",
    "order_count", "order_amount", "order_points", "sale_price", "sale_points",
    "upload_points", "upload_amount", "actiontype", "analysis_date",
)

# Columns the loader adds to every landed line.
LOAD_COLUMNS = ("batch_id", "landing_file", "landed_at")

# The analytic view of one landing row, in output order.
TYPED_COLUMNS = (
    "batch_id", "user_id", "business_type", "business_code", "valid",
    "action_type", "event_date", "amount", "brand_id", "brand_name",
    "user_source", "source", "city", "province", "country", "phone", "gender",
    "source_type", "created_date", "birth_date",
)


def read_landing_csv(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """Read delivered CSV files by header name; every feed column stays text, empty ones are NULL.

    Quoted values may hold commas, line breaks and doubled quotes.

    The batch id, when given, is attached as the load column ``batch_id``; the
    file each line came from becomes ``landing_file``.
    """
    raw = spark.read.options(
        header=True, inferSchema=False, multiLine=True, escape='"', recursiveFileLookup=True,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).csv(path)
    cols = [F.nullif(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in FEED_COLUMNS]
    df = raw.select(*cols, F.input_file_name().alias("landing_file"))
    if batch_id is not None:
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return df


def typed_feed(landing: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Type the analytic columns of every landing row, once, at the edge.

    Text the job compares as text (ids, codes, names, attributes) is kept as
    delivered, untrimmed and case kept, with empty strings as NULL. One output
    row per input row, repeats kept. ``extra`` names further input columns to
    carry along unchanged, under their own names.
    """
    used = (
        "shoulv_userid", "businesstype", "actiontype", "analysis_date", "order_amount", "ent_id",
        "ent_name", "user_source", "source", "city", "province", "country", "user_mobile",
        "user_gender", "sourcetype", "user_createtime", "user_birthday",
    )
    t = {c: blank_to_null(F.col(c)) for c in used}
    carried = [F.col(c) for c in extra]
    code = business_code(t["businesstype"])
    return landing.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        t["shoulv_userid"].alias("user_id"),
        t["businesstype"].alias("business_type"),
        code.alias("business_code"),
        F.coalesce(code != 0, F.lit(False)).alias("valid"),
        t["actiontype"].alias("action_type"),
        iso_day(t["analysis_date"]).alias("event_date"),
        amount_cents(t["order_amount"]).alias("amount"),
        t["ent_id"].alias("brand_id"),
        t["ent_name"].alias("brand_name"),
        t["user_source"].alias("user_source"),
        t["source"].alias("source"),
        t["city"].alias("city"),
        t["province"].alias("province"),
        t["country"].alias("country"),
        t["user_mobile"].alias("phone"),
        t["user_gender"].alias("gender"),
        t["sourcetype"].alias("source_type"),
        epoch_ms_to_day(t["user_createtime"]).alias("created_date"),
        epoch_ms_to_day(t["user_birthday"]).alias("birth_date"),
        *carried,
    )


def valid_rows(typed: DataFrame) -> DataFrame:
    """Rows with a whole, non-zero business type; the rest are ignored by grading."""
    return typed.where(F.col("valid"))


# The same typing in DuckDB SQL, over a view named landing_events. Tests run
# the Spark jobs against queries built on this.
TYPED_FEED_SQL = r"""
select
  batch_id,
  nullif(shoulv_userid, '') as user_id,
  nullif(businesstype, '') as business_type,
  case when regexp_full_match(businesstype, ' *[+-]?[0-9]+ *')
       then try_cast(trim(businesstype) as integer) end as business_code,
  coalesce(case when regexp_full_match(businesstype, ' *[+-]?[0-9]+ *')
       then try_cast(trim(businesstype) as integer) end <> 0, false) as valid,
  nullif(actiontype, '') as action_type,
  case when regexp_full_match(analysis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       then try_cast(analysis_date as date) end as event_date,
  case when nullif(order_amount, '') is null then 0.00::decimal(18,2)
       else try_cast(order_amount as decimal(18,2)) end as amount,
  nullif(ent_id, '') as brand_id,
  nullif(ent_name, '') as brand_name,
  nullif(user_source, '') as user_source,
  nullif(source, '') as source,
  nullif(city, '') as city,
  nullif(province, '') as province,
  nullif(country, '') as country,
  nullif(user_mobile, '') as phone,
  nullif(user_gender, '') as gender,
  nullif(sourcetype, '') as source_type,
  case when regexp_full_match(user_createtime, ' *[+-]?[0-9]+ *')
       then cast(to_timestamp(trunc(try_cast(trim(user_createtime) as bigint) / 1000)) at time zone 'UTC' as date) end as created_date,
  case when regexp_full_match(user_birthday, ' *[+-]?[0-9]+ *')
       then cast(to_timestamp(trunc(try_cast(trim(user_birthday) as bigint) / 1000)) at time zone 'UTC' as date) end as birth_date
from landing_events
"""
