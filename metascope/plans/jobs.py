"""Runnable jobs: each reads the tables stored in one folder and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults describe a typical run against a warehouse schema ``dwh`` and
its busiest fact table. Jobs that must leave files behind (the DDL export,
the reusable search table, the streaming search) write below the session's
shared checkpoint folder unless given an explicit path, always into folders
of their own; they never delete existing files.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metascope.operators import copies, ddl, hierarchy, lineage, lookups, repoint, search, suggestions, sync, usage
from metascope.sources.tables import read_table, table_path
from metascope.sources.text import write_text_lines
from metascope.sources.workspace import current_run, publish_run, run_folder, scratch_path
from metascope.streaming.search_stream import start_attribute_search_stream

DEFAULT_SCHEMA = "dwh"
DEFAULT_OTHER_SCHEMA = "dwh_archive"
DEFAULT_NEW_SCHEMA = "core"
DEFAULT_TABLE = "dim_counterparty"
DEFAULT_LOOKUP_TABLE = "fact_shipment_line"
DEFAULT_PATTERN = "%FACT_SHIPMENT_LINE%"
DEFAULT_NAME = "FACT_SHIPMENT_LINE"
DEFAULT_IDS = tuple(str(i) for i in range(1, 201))
DEFAULT_FOLDER = 1
DEFAULT_TRANSFORMATION = 7


def _digest(*parts: object) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- DDL


@dataclass(frozen=True)
class DdlExport:
    statements: DataFrame
    missing: DataFrame
    text_path: str


def export_ddl(
    spark: SparkSession, tables_dir: str, schema: str = DEFAULT_SCHEMA, output_path: str | None = None
) -> DdlExport:
    """The DDL job: statements of listed tables, a text folder of them, and the missing names.

    Each run writes a new run folder below ``output_path`` (default: below
    the shared folder) and, once complete, makes it the current one, which
    ``last_ddl_export`` reads. A run that stops leaves the current one as it
    was. Statements are computed once into a Parquet table; the text folder
    and the returned DataFrame read that table.
    """
    out = run_folder(output_path or scratch_path(spark, "ddl_export", _digest(tables_dir, schema)))
    catalog = _t(spark, tables_dir, "catalog_columns")
    wanted = _t(spark, tables_dir, "wanted_tables")
    ddl.generate_ddl(catalog, schema, wanted).write.parquet(f"{out}/statements")
    statements = spark.read.parquet(f"{out}/statements")
    write_text_lines(statements, "ddl", f"{out}/ddl_text")
    ddl.missing_tables(wanted, catalog, schema).write.parquet(f"{out}/missing")
    publish_run(spark, out)
    return _ddl_run(spark, out)


def _ddl_run(spark: SparkSession, run: str) -> DdlExport:
    return DdlExport(spark.read.parquet(f"{run}/statements"), spark.read.parquet(f"{run}/missing"), f"{run}/ddl_text")


def last_ddl_export(spark: SparkSession, output_path: str) -> DdlExport:
    """The last complete run of ``export_ddl`` into ``output_path``."""
    return _ddl_run(spark, current_run(spark, output_path))


def ddl_export(spark: SparkSession, tables_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Run the DDL job and return its statements."""
    return export_ddl(spark, tables_dir, schema).statements


def ddl_schema_all_tables(spark: SparkSession, tables_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    return ddl.generate_ddl(_t(spark, tables_dir, "catalog_columns"), schema)


def ddl_all_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ddl.generate_ddl(_t(spark, tables_dir, "catalog_columns"))


def ddl_single_table(
    spark: SparkSession, tables_dir: str, schema: str = DEFAULT_SCHEMA, table: str = DEFAULT_TABLE
) -> DataFrame:
    return ddl.single_table_ddl(_t(spark, tables_dir, "catalog_columns"), schema, table)


def missing_listed_tables(spark: SparkSession, tables_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    return ddl.missing_tables(_t(spark, tables_dir, "wanted_tables"), _t(spark, tables_dir, "catalog_columns"), schema)


def missing_tables_elsewhere(spark: SparkSession, tables_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    return ddl.missing_tables_elsewhere(
        _t(spark, tables_dir, "wanted_tables"), _t(spark, tables_dir, "catalog_columns"), schema
    )


def listed_catalog_columns(spark: SparkSession, tables_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    return ddl.listed_catalog_columns(
        _t(spark, tables_dir, "catalog_columns"), _t(spark, tables_dir, "wanted_tables"), schema
    )


def column_ddl_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ddl.column_fragments(_t(spark, tables_dir, "catalog_columns"))


def table_column_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ddl.table_column_lists(_t(spark, tables_dir, "catalog_columns"))


def table_columns_lookup(
    spark: SparkSession, tables_dir: str, schema: str = DEFAULT_SCHEMA, table: str = DEFAULT_LOOKUP_TABLE
) -> DataFrame:
    return ddl.table_columns(_t(spark, tables_dir, "catalog_columns"), schema, table)


def ddl_schema_diff(
    spark: SparkSession, tables_dir: str, schema_a: str = DEFAULT_SCHEMA, schema_b: str = DEFAULT_OTHER_SCHEMA
) -> DataFrame:
    return ddl.schema_diff(_t(spark, tables_dir, "catalog_columns"), schema_a, schema_b)


# ---------------------------------------------------------------- folders


def directory_path_lookup(spark: SparkSession, tables_dir: str, ids: tuple[str, ...] = DEFAULT_IDS) -> DataFrame:
    return hierarchy.directory_path_lookup(
        _t(spark, tables_dir, "transformations"), _t(spark, tables_dir, "directories"), list(ids)
    )


def directory_path_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.transformation_paths(_t(spark, tables_dir, "transformations"), _t(spark, tables_dir, "directories"))


def directory_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.directory_ancestors(_t(spark, tables_dir, "directories"))


def directory_full_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.directory_full_paths(_t(spark, tables_dir, "directories"))


def transformation_full_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.transformation_full_paths(
        _t(spark, tables_dir, "transformations"), _t(spark, tables_dir, "directories")
    )


def directory_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.directory_cycles(_t(spark, tables_dir, "directories"))


def truncated_directory_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.truncated_directory_paths(
        _t(spark, tables_dir, "transformations"), _t(spark, tables_dir, "directories")
    )


def orphan_transformations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.orphan_transformations(_t(spark, tables_dir, "transformations"), _t(spark, tables_dir, "directories"))


def dangling_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.dangling_directories(_t(spark, tables_dir, "directories"))


def transformations_in_subtree(spark: SparkSession, tables_dir: str, folder_id: int = DEFAULT_FOLDER) -> DataFrame:
    return hierarchy.transformations_in_subtree(
        _t(spark, tables_dir, "transformations"), _t(spark, tables_dir, "directories"), folder_id
    )


# ---------------------------------------------------------------- searches


def attribute_search(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return search.attribute_search(
        _t(spark, tables_dir, "step_attributes"), _t(spark, tables_dir, "transformations"), pattern
    )


def attribute_search_exact(spark: SparkSession, tables_dir: str, name: str = DEFAULT_NAME) -> DataFrame:
    return search.attribute_search_exact(
        _t(spark, tables_dir, "step_attributes"), _t(spark, tables_dir, "transformations"), name
    )


def attribute_search_fuzzy(
    spark: SparkSession, tables_dir: str, name: str = DEFAULT_NAME, max_distance: int = 2
) -> DataFrame:
    return search.attribute_search_fuzzy(
        _t(spark, tables_dir, "step_attributes"), _t(spark, tables_dir, "transformations"), name, max_distance
    )


def attributes_with_directory(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the distinct attributes with folder ids as a Parquet table and return it.

    Later sessions find the table with ``stored_attributes``.
    """
    out = run_folder(output_path or scratch_path(spark, "attributes_with_directory", _digest(tables_dir)))
    search.attributes_with_directory(
        _t(spark, tables_dir, "step_attributes"), _t(spark, tables_dir, "transformations")
    ).write.parquet(out)
    publish_run(spark, out)
    return spark.read.parquet(out)


def stored_attributes(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The table that ``attributes_with_directory`` wrote last for the same folders, for repeated searches."""
    return spark.read.parquet(current_run(spark, output_path or scratch_path(spark, "attributes_with_directory", _digest(tables_dir))))


def attribute_search_stream(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_PATTERN,
    output_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Run the streaming search over everything present now and return the output table.

    Each call starts afresh in folders of its own. To go on from an earlier
    run, pass the output and checkpoint folders of that run.
    """
    if (output_path is None) != (checkpoint_path is None):
        raise ValueError("pass both output_path and checkpoint_path, or neither")
    base = run_folder(scratch_path(spark, "attribute_search_stream", _digest(tables_dir, pattern)))
    out = output_path or f"{base}/output"
    chk = checkpoint_path or f"{base}/checkpoint"
    query = start_attribute_search_stream(
        spark,
        table_path(tables_dir, "step_attributes"),
        _t(spark, tables_dir, "transformations"),
        pattern,
        out,
        chk,
    )
    query.awaitTermination()
    return spark.read.schema(search_output_schema()).parquet(out)


def search_output_schema() -> str:
    return "id_transformation bigint, code string, value_str string, id_directory bigint"


def output_table_lookup(spark: SparkSession, tables_dir: str, name: str = DEFAULT_LOOKUP_TABLE) -> DataFrame:
    return search.output_table_lookup(
        _t(spark, tables_dir, "step_attributes"), _t(spark, tables_dir, "transformations"), name
    )


def orphan_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.orphan_attributes(_t(spark, tables_dir, "step_attributes"), _t(spark, tables_dir, "transformations"))


def listed_table_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.listed_table_search(
        _t(spark, tables_dir, "step_attributes"),
        _t(spark, tables_dir, "transformations"),
        _t(spark, tables_dir, "wanted_tables"),
    )


# ---------------------------------------------------------------- chained lookups and usage


def table_usage_lookup(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return lookups.table_usage_lookup(
        _t(spark, tables_dir, "step_attributes"),
        _t(spark, tables_dir, "transformations"),
        _t(spark, tables_dir, "directories"),
        pattern,
    )


def table_usage_lookup_exact(spark: SparkSession, tables_dir: str, name: str = DEFAULT_NAME) -> DataFrame:
    return lookups.table_usage_lookup_exact(
        _t(spark, tables_dir, "step_attributes"),
        _t(spark, tables_dir, "transformations"),
        _t(spark, tables_dir, "directories"),
        name,
    )


def listed_table_usage_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.listed_table_usage_paths(
        _t(spark, tables_dir, "step_attributes"),
        _t(spark, tables_dir, "transformations"),
        _t(spark, tables_dir, "directories"),
        _t(spark, tables_dir, "wanted_tables"),
    )


def catalog_table_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.catalog_table_usage(_t(spark, tables_dir, "catalog_columns"), _t(spark, tables_dir, "step_attributes"))


def unused_catalog_tables(spark: SparkSession, tables_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    return usage.unused_catalog_tables(
        _t(spark, tables_dir, "catalog_columns"), _t(spark, tables_dir, "step_attributes"), schema
    )


def schema_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.schema_usage_summary(_t(spark, tables_dir, "catalog_columns"), _t(spark, tables_dir, "step_attributes"))


def ddl_for_transformation_tables(
    spark: SparkSession, tables_dir: str, id_transformation: int = DEFAULT_TRANSFORMATION
) -> DataFrame:
    return usage.ddl_for_transformation_tables(
        _t(spark, tables_dir, "catalog_columns"), _t(spark, tables_dir, "step_attributes"), id_transformation
    )


def sql_table_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.sql_table_references(_t(spark, tables_dir, "step_attributes"), _t(spark, tables_dir, "catalog_columns"))


# ---------------------------------------------------------------- lineage and migration


def table_change_impact(spark: SparkSession, tables_dir: str, table: str = DEFAULT_NAME) -> DataFrame:
    return lineage.table_change_impact(_t(spark, tables_dir, "database_steps"), _t(spark, tables_dir, "transformations"), table)


def transformation_load_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.transformation_load_order(_t(spark, tables_dir, "database_steps"), _t(spark, tables_dir, "transformations"))


def dependency_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.dependency_loops(_t(spark, tables_dir, "database_steps"), _t(spark, tables_dir, "transformations"))


def downstream_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.downstream_reach(_t(spark, tables_dir, "database_steps"))


def listed_table_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.listed_table_sources(_t(spark, tables_dir, "database_steps"), _t(spark, tables_dir, "wanted_tables"))


def directory_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.directory_rollup(_t(spark, tables_dir, "directories"), _t(spark, tables_dir, "transformations"))


def copied_transformations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copies.copied_transformations(
        _t(spark, tables_dir, "step_attributes"), _t(spark, tables_dir, "database_steps"), _t(spark, tables_dir, "transformations")
    )


def missing_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.missing_name_suggestions(_t(spark, tables_dir, "catalog_columns"), _t(spark, tables_dir, "wanted_tables"))


def repoint_listed_tables(
    spark: SparkSession, tables_dir: str, old_schema: str = DEFAULT_SCHEMA, new_schema: str = DEFAULT_NEW_SCHEMA
) -> DataFrame:
    attributes, steps, wanted = (_t(spark, tables_dir, name) for name in ("step_attributes", "database_steps", "wanted_tables"))
    return repoint.repoint_listed_tables(attributes, steps, wanted, old_schema, new_schema)


def schema_sync_script(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SCHEMA, target: str = DEFAULT_OTHER_SCHEMA, output_path: str | None = None
) -> DataFrame:
    """Write the migration statements as text, one per line, into a new run folder and return them with their keys."""
    out = run_folder(output_path or scratch_path(spark, "schema_sync_script", _digest(tables_dir, source, target)))
    sync.schema_sync_script(_t(spark, tables_dir, "catalog_columns"), source, target).write.parquet(f"{out}/statements")
    statements = spark.read.parquet(f"{out}/statements")
    write_text_lines(statements, "statement", f"{out}/text")
    publish_run(spark, out)
    return statements
