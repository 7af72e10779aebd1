"""The streaming search reads late files and sees a replaced export."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq

from metascope.plans import jobs
from metascope.sources.tables import read_table
from metascope.streaming.search_stream import start_attribute_search_stream
from test_against_duckdb import _folders


def test_old_file_and_replaced_export(spark, scratch_dir):
    source, tables, watched = _folders()[0], f"{scratch_dir}/tables", f"{scratch_dir}/watched"
    os.mkdir(watched)
    shutil.copytree(source, tables, copy_function=shutil.copyfile)
    os.chmod(tables, 0o755)
    attributes = pq.read_table(f"{source}/step_attributes.parquet")
    half = attributes.num_rows // 2
    expected = {tuple(row) for row in jobs.attribute_search(spark, source).collect()}

    for number, part in enumerate((attributes.slice(0, half), attributes.slice(half))):
        path = f"{watched}/{number}.parquet"
        pq.write_table(part, path)
        if number:
            old = time.time() - 30 * 86400
            os.utime(path, (old, old))
        transformations = read_table(spark, source, "transformations")
        start_attribute_search_stream(spark, watched, transformations, jobs.DEFAULT_PATTERN, f"{scratch_dir}/out", f"{scratch_dir}/progress").awaitTermination()
    assert {tuple(row) for row in spark.read.parquet(f"{scratch_dir}/out").collect()} == expected

    pq.write_table(attributes.slice(0, half), f"{tables}/step_attributes.parquet")
    first = {tuple(row) for row in jobs.attribute_search_stream(spark, tables).collect()}
    pq.write_table(pa.concat_tables([attributes]), f"{tables}/step_attributes.parquet")
    assert first <= expected == {tuple(row) for row in jobs.attribute_search_stream(spark, tables).collect()}
