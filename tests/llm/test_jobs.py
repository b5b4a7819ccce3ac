"""Run every built-in job through the CLI on edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_DOCS, documents
from wickline.llm.__main__ import JOBS, main
from wickline.sources.tables import table_path


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["awkward", "empty"])
def test_every_job_outputs_all_input_ids(spark, tmp_path, rows):
    docs = documents(spark, rows)
    id_col = F.col("doc_id")
    tables = {
        "documents": docs.withColumn("lang", F.when(id_col % 2 == 1, "odd")),
        "labels": docs.withColumn("toxic", F.when(id_col > 1, id_col % 2).cast("int")),
        "benchmark": docs.filter("doc_id IS NULL OR doc_id < 7").withColumn(
            "item_id", id_col
        ),
        "pages": docs.withColumns(
            {"page_id": id_col, "url": F.col("text"), "html": F.col("text")}
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(tmp_path, name))

    def run_and_collect_ids(job: str) -> set:
        main([job, str(tmp_path), str(tmp_path / job)])
        return set(pq.read_table(tmp_path / job).column(0).to_pylist())

    with ThreadPoolExecutor(4) as pool:
        ids_by_job = dict(zip(JOBS, pool.map(run_and_collect_ids, JOBS)))
    assert ids_by_job == dict.fromkeys(JOBS, {doc_id for doc_id, _ in rows})
