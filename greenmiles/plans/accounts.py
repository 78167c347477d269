"""People behind member accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles.operators.links import linked_groups
from greenmiles.sources.feeds import scan_feed


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that seem to belong to one person, since each account earns and redeems on its own.

    Two accounts are linked if they were delivered with the same e-mail, whatever its
    case and outer spaces, or with the same tax id, whatever its punctuation and leading
    zeros; links chain.  All delivered members count, also those that no load stores.
    """
    digits = F.regexp_replace(F.regexp_replace("tax_id", "[^0-9]", ""), "^0+", "")
    written = F.explode(F.array(F.concat(F.lit("@"), F.nullif(F.lower(F.trim("email")), F.lit(""))),
                                F.concat(F.lit("#"), F.nullif(digits, F.lit("")))))
    holders = scan_feed(spark, folder, "members").select("member_id", written.alias("value"))
    return linked_groups(holders, "member_id", "value").withColumnRenamed("members", "accounts")
