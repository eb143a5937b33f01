"""Adding newly arriving users beside the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingflow.functions import enum_member, fold
from bookingflow.functions.parse import valid_json
from bookingflow.model import spec_for
from bookingflow.operators.ids import assign_ids, max_key

REQUIRED = ("first_name", "last_name", "email", "role")


def check_new_users(incoming: DataFrame, stored: DataFrame, clients: DataFrame) -> DataFrame:
    """The incoming users with ``violations``, the names of the rules that each breaks in ascending order, and
    ``accepted``. An e-mail may occur once among incoming and stored users, ignoring case, accents and trailing
    spaces; access lists are JSON arrays of the ids of known clients."""
    emails = incoming.select("email").unionByName(stored.select("email")).where("email is not null")
    repeated = (emails.groupBy(fold("email").alias("_email")).count().where("count > 1")
                .select("_email", F.lit(True).alias("_repeated")))
    ids = F.try_variant_get(F.try_parse_json(valid_json("clients_access_to")), "$", "array<variant>")
    listed = incoming.withColumn("_ids", F.when(F.forall(ids, lambda x: F.schema_of_variant(x) == "BIGINT"),
                                                F.transform(ids, lambda x: x.cast("bigint"))))
    unknown = (listed.select("id", F.explode("_ids").alias("cid")).join(clients.select("cid"), "cid", "left_anti")
               .select("id").distinct().withColumn("_unknown", F.lit(True)))
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    broken = {
        "bad_access": F.col("clients_access_to").isNotNull() & F.col("_ids").isNull(),
        "bad_role": F.col("role").isNotNull() & enum_member("role", spec_for("users").column("role").domain).isNull(),
        "missing_value": missing,
        "repeated_email": F.col("_repeated").isNotNull(),
        "unknown_client": F.col("_unknown").isNotNull(),
    }
    found = F.array_compact(F.array(*[F.when(hit, F.lit(name)) for name, hit in broken.items()]))
    return (listed.join(repeated, fold("email") == F.col("_email"), "left").join(unknown, "id", "left")
            .withColumn("violations", found).withColumn("accepted", F.size("violations") == 0)
            .select(*incoming.columns, "violations", "accepted"))


def onboard_users(incoming: DataFrame, stored: DataFrame, clients: DataFrame, target: str, on_error: str = "fail") -> DataFrame:
    """Check the incoming users and write under the new folder ``target``: in ``fail`` mode all of them, or none
    if any is rejected; in ``quarantine`` mode the accepted ones to ``agency_users``, with new ids, and the
    others with their violations to ``_rejected``."""
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    spark = incoming.sparkSession
    check_new_users(incoming, stored, clients).write.parquet(f"{target}/_checked")
    checked = spark.read.parquet(f"{target}/_checked")
    rejected = checked.where("not accepted")
    if on_error == "quarantine" or rejected.isEmpty():
        rejected.write.parquet(f"{target}/_rejected")
        checked.where("accepted").select(*incoming.columns).write.parquet(f"{target}/_accepted")
        highest = max(max_key(stored, "id"), max_key(incoming, "id"))
        assign_ids(spark.read.parquet(f"{target}/_accepted"), "id", highest).write.parquet(f"{target}/agency_users")
    return checked.select("id", "email", "violations", "accepted")
