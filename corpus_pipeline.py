"""Turn a raw document table into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; :func:`run`
writes it as Parquet and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabula.llm import line_dedup, mixing, packing, quality, simhash
from tabula.llm.common import settle
from tabula.sources.tables import read_table

STAGES = [
    ("quality rules", lambda spark, docs, folder: quality.keep_good(spark, docs, folder)),
    ("line dedup", lambda spark, docs, folder: line_dedup.keep_new_lines(docs)),
    ("SimHash near-dedup", lambda spark, docs, folder: simhash.keep_one_of_each(docs)),
    ("mixing sources to target weights", lambda spark, docs, folder: mixing.mix(docs)),
    ("best-fit packing", lambda spark, docs, folder: packing.packed_documents(docs)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``: pieces of token ids and their places in sequences.

    A null text fails the quality rules and a null id or source is a value like others. Of equal rows one stays,
    which the mix may take twice. An empty table gives no rows.
    """
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, folder))
    return docs
