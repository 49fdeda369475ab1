"""Copies of the tables that hold addresses, without the people deleted from the list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.functions.keys import email_key
from listlens.sources.tables import read_table, table_path

#: Tables that hold addresses, and the column that does.
ADDRESS_COLUMNS = {
    "subscribers": "email", "acquisitions": "email", "click_events": "email", "click_totals": "email_address", "quiz_responses": "email",
}


def deleted_people(subscribers: DataFrame) -> DataFrame:
    """The e-mail keys whose rows on the list all have the state 'Deleted', whatever their spelling."""
    return (
        subscribers.groupBy(email_key("email").alias("email_key")).agg(F.every(F.col("state").eqNullSafe("Deleted")).alias("is_deleted"))
        .where("is_deleted and email_key <> ''").select("email_key"))


def without_people(rows: DataFrame, address: str, people: DataFrame) -> DataFrame:
    """The rows whose address is none of people's, which has each email_key once.

    Only people are held in memory, a part in each task. A merge join would sort the rows,
    and one mailbox can have a tenth of all clicks, which would be sorted in one task.
    """
    return rows.join(people.hint("shuffle_hash"), email_key(rows[address]) == people["email_key"], "left_anti")


def erase_deleted(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Write the tables of ADDRESS_COLUMNS to the new folder out without any row of a deleted person.

    All other rows are copied unchanged: repeated ones, those without an address and those
    of people who aren't on the list. Returns per table: table_name, row_count (rows read)
    and erased (rows left out). The tables read stay, and who runs this decides when the
    copies take their place.
    """
    deleted = deleted_people(read_table(spark, source, "subscribers"))
    counts = []
    for name, address in ADDRESS_COLUMNS.items():
        rows = read_table(spark, source, name, check=True)
        without_people(rows, address, deleted).write.parquet(table_path(out, name))
        n_read = rows.count()
        counts.append((name, n_read, n_read - read_table(spark, out, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, erased bigint")
