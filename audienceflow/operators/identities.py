"""Customer ids that belong to one person, by the contact details they share.

Two ids are linked when rows of both hold the same value of one contact column.
A value that very many ids share links each of them to the least id only, so
the links grow with the ids and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audienceflow.functions.feed_columns import blank_to_null
from audienceflow.operators.components import components
from audienceflow.plans.warehouse import materialize

#: Feed columns whose values belong to one person.
CONTACTS = ("user_mobile", "openid", "wxid")


def customer_identities(landing: DataFrame, contacts: Sequence[str] = CONTACTS) -> DataFrame:
    """user_id, person_id (the person's least id) and ids (how many the person has).

    Ids and values are exact text; empty text is NULL, and NULL links nothing.
    """
    rows = landing.select(blank_to_null("shoulv_userid").alias("user_id"), *[blank_to_null(c).alias(c) for c in contacts])
    rows = rows.where(F.col("user_id").isNotNull())
    details = F.explode(F.array(F.struct(F.lit(-1).alias("kind"), F.lit("").alias("value")), *[
        F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in enumerate(contacts)
    ]))
    # One pass over the feed: every id has a row of kind -1, and one for each of its values.
    held = materialize(rows.select("user_id", details.alias("d")).select("user_id", "d.*").where("value is not null").distinct())
    values = held.where("kind >= 0")
    shared = values.groupBy("kind", "value").agg(F.min("user_id").alias("least"), F.count("*").alias("ids")).where("ids > 1")
    links = values.join(materialize(shared.drop("ids")), ["kind", "value"]).select("user_id", "least")
    linked = components(links)
    sizes = materialize(linked.groupBy("root").agg((F.count("*") + 1).alias("ids")))
    persons = linked.join(sizes, "root").select(F.col("id").alias("user_id"), F.col("root").alias("person_id"), "ids")
    persons = persons.unionByName(sizes.select(F.col("root").alias("user_id"), F.col("root").alias("person_id"), "ids"))
    return held.where("kind = -1").select("user_id").join(persons, "user_id", "left").select(
        "user_id", F.coalesce("person_id", "user_id").alias("person_id"), F.coalesce("ids", F.lit(1)).cast("long").alias("ids")
    )
