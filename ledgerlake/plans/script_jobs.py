"""Jobs over folders of database script files: restore every database, compare and trace backups, report on what was restored."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ledgerlake.functions.literals import spark_sql_string, sql_identifier
from ledgerlake.operators.scripts import RestoredScripts, Shape, restore_scripts
from ledgerlake.operators.workbook import write_routed_workbooks
from ledgerlake.plans.catalog import namespace_name, partition_folder, warehouse_location, write_folders
from ledgerlake.session import filesystem, new_work_path

#: A follow-up change: the table it rewrites, and a function that makes its new rows from all restored tables.
Change = tuple[str, Callable[[dict[str, DataFrame]], DataFrame]]
DATABASE_PREFIX = "restored_"
USERS = "tbl_user"
USER_COLUMNS = "id bigint, login string, email string, display_name string, role string, is_active boolean, created_at timestamp_ntz"
#: What the tax report reads, for folders whose scripts don't create all of it.
REPORT_TABLES = {
    "tbl_customer_invoice": "id bigint, order_id bigint, search_serial string, amount bigint, qb_amount bigint, created_date timestamp_ntz, status string",
    "tbl_order": "id bigint, search_serial string",
    "tbl_part": "id bigint, order_id bigint, status string",
    "tbl_tax_region": "id bigint, tax_type string",
    "tbl_part_tax_price": "part_id bigint, tax_region_id bigint, price bigint",
}


def switch_off_users_without_email(tables: dict[str, DataFrame]) -> DataFrame:
    return tables[USERS].withColumn("is_active", F.when(F.col("email").isNull(), F.lit(False)).otherwise(F.col("is_active")))


def remove_inactive_users(tables: dict[str, DataFrame]) -> DataFrame:
    return tables[USERS].where("is_active is null or is_active")


USER_CLEANUP: list[Change] = [(USERS, switch_off_users_without_email), (USERS, remove_inactive_users)]


def restore_script_files(spark: SparkSession, path: str, changes: Sequence[Change] = (), prefix: str = DATABASE_PREFIX) -> dict[str, DataFrame]:
    """Restore each database from its latest script file, then make the caller's changes where the load was clean.

    Each change gets all restored tables, with a column ``database`` that tells their rows apart, and returns the new rows of its table.
    Changes are made in order, in one pass over all databases. A database with a rejected statement is left unchanged and
    reported as failed.

    Every database gets a namespace (created if absent) whose tables are typed as its script declares. Returns the tables as written, each with
    ``database`` and ``patched``, and two more: ``_status`` (database, file_name, rejected, patched) and ``_rejected`` (the statements).
    """
    restored = restore_scripts(spark, path, latest_only=True)
    base = new_work_path(spark, "restored_databases")
    names = {"_rejected": restored.rejected.join(restored.files.select("file_name", "database"), "file_name")}
    counts = restored.rejected.groupBy("file_name").agg(F.count("*").alias("rejected"))
    names["_status"] = restored.files.join(counts, "file_name", "left").select(
        "database", "file_name", F.coalesce("rejected", F.lit(0)).alias("rejected"), F.col("rejected").isNull().alias("patched"))
    for name, df in names.items():
        df.write.parquet(f"{base}/{name}")
        names[name] = spark.read.schema(df.schema).parquet(f"{base}/{name}")
    status = names["_status"].select("database", "patched")
    loaded = {name: restored.table(name).drop("file_name").join(status, "database") for name in sorted({s.table for s in restored.shapes})}
    tables = {name: df.where("patched").drop("patched") for name, df in loaded.items()}
    changed = set()
    for name, change in changes if restored.shapes else ():  # without any table there is nothing to change
        tables[name] = change(tables)
        changed.add(name)
    for name, df in loaded.items():
        if name in changed:
            df = df.where("not patched").unionByName(tables[name].withColumn("patched", F.lit(True)))
        names[name] = df
    return names | _publish(spark, restored, {n: names[n] for n in loaded}, base, prefix)


def _publish(spark: SparkSession, restored: RestoredScripts, tables: dict[str, DataFrame], base: str, prefix: str) -> dict[str, DataFrame]:
    """Write each table for every distinct declaration, and register it in the namespaces of the databases that declare it so.

    Rows are written twice: whole, for jobs over all databases, and to a folder for each database, which holds that database's own table.
    Reading thousands of small folders again would take longer than the jobs themselves.
    """
    declared = restored.declared.join(restored.files.select("file_name", "database"), "file_name")
    shapes = {shape.name: shape for shape in restored.shapes}
    owned: dict[str, list[Shape]] = {row["database"]: [] for row in restored.files.select("database").collect()}
    for row in declared.select("shape", "database").collect():  # the catalog gets an entry for each of these anyway
        owned[row["database"]].append(shapes[row["shape"]])
    known = {row[0].strip("`") for row in spark.sql("SHOW NAMESPACES").collect()}

    def write(shape: Shape) -> DataFrame:
        rows = tables[shape.table]
        if sum(s.table == shape.table for s in restored.shapes) > 1:
            rows = rows.join(declared.where(F.col("shape") == shape.name).select("database"), "database", "left_semi")
        typed = rows.select("database", "patched", *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in shape.schema.fields])
        typed.write.parquet(f"{base}/{shape.name}")
        whole = spark.read.schema(typed.schema).parquet(f"{base}/{shape.name}")
        write_folders(whole.drop("patched"), "database", f"{base}/databases/{shape.name}")
        return whole

    def register(database: str) -> None:
        namespace = namespace_name(prefix, database)
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {sql_identifier(namespace)} LOCATION {spark_sql_string(warehouse_location(spark, namespace))}")
        for shape in owned[database]:
            table = f"{sql_identifier(namespace)}.{sql_identifier(shape.table)}"
            folder = f"{base}/databases/{shape.name}/{partition_folder('database', database)}"
            fs, local = filesystem(folder)
            fs.create_dir(local, recursive=True)  # a table without rows has no folder yet
            columns = ", ".join(f"{sql_identifier(f.name)} {f.dataType.simpleString()}" for f in shape.schema.fields)
            if namespace in known:
                spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION {spark_sql_string(folder)}")

    written: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=8) as pool:
        for shape, rows in zip(restored.shapes, pool.map(write, restored.shapes)):
            written[shape.table] = written[shape.table].unionByName(rows, allowMissingColumns=True) if shape.table in written else rows
        list(pool.map(register, sorted(owned)))
    return written


def restored_users(spark: SparkSession, path: str) -> DataFrame:
    """Users of all restored databases, after switching off those without an e-mail address and removing inactive ones."""
    tables = restore_script_files(spark, path, USER_CLEANUP)
    users = tables[USERS] if USERS in tables else spark.createDataFrame([], f"database string, {USER_COLUMNS}, patched boolean")
    return users.select("database", "id", "login", "email", "display_name", "role", "is_active", "created_at", "patched")


# --------------------------------------------------------------------------- successive backups

def row_digest(columns: list[T.StructField]) -> F.Column:
    """A digest that is equal exactly for rows whose typed columns are all equal, in whatever order they were declared."""
    text = lambda f: F.hex(f.name) if isinstance(f.dataType, T.BinaryType) else F.col(f"`{f.name}`").cast("string")
    parts = [text(f).alias(f.name) for f in sorted(columns, key=lambda f: f.name)]
    return F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256)


def changes_between_scripts(spark: SparkSession, path: str) -> DataFrame:
    """How many rows of each table every script file adds to, and removes from, the file before it of the same database.

    Each row counts +1 for its own file and -1 for the next. Summed per distinct row, what is left over was added or removed. No rows are joined.
    """
    restored = restore_scripts(spark, path)
    order = Window.partitionBy("database").orderBy("taken_at", "file_name")
    files = restored.files.withColumn("previous", F.lag("file_name").over(order))
    pairs = files.where("previous is not null").select("database", F.col("file_name").alias("later"), "previous")
    roles = pairs.select(F.col("later").alias("file_name"), "later", F.lit(1).alias("sign")).unionByName(
        pairs.select(F.col("previous").alias("file_name"), "later", F.lit(-1).alias("sign")))
    rows = restored.declared.select("file_name", "table_name", F.lit(None).cast("string").alias("digest"))  # so that empty tables count
    for shape in restored.shapes:
        rows = rows.unionByName(restored.rows_of(shape).select("file_name", F.lit(shape.table).alias("table_name"), row_digest(shape.schema.fields).alias("digest")))
    sign = F.when(F.col("digest").isNull(), 0).otherwise(F.col("sign"))
    distinct = rows.join(roles, "file_name").groupBy("later", "table_name", "digest").agg(
        F.sum(sign).alias("balance"), F.sum(F.greatest(sign, F.lit(0))).alias("after"), F.sum(F.greatest(-sign, F.lit(0))).alias("before"))
    counted = distinct.groupBy("later", "table_name").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
        F.sum(F.greatest("balance", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("balance"), F.lit(0))).alias("removed"))
    return counted.join(pairs, "later").select(
        "database", F.col("later").alias("file_name"), F.col("previous").alias("previous_file"), "table_name", "rows_before", "rows_after", "added", "removed")


def table_histories(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """For every table that the scripts create: each distinct row with the times from and to which successive scripts hold it.

    A script with a rejected statement is passed over; the result's ``_passed_over`` names these. ``valid_to`` is NULL for rows in the latest script.
    """
    restored = restore_scripts(spark, path)
    base = new_work_path(spark, "table_histories")
    order = Window.partitionBy("database").orderBy("taken_at", "file_name")
    good = restored.files.join(restored.failed_files(), "file_name", "left_anti").select(
        "file_name", F.row_number().over(order).alias("number"), F.col("taken_at").alias("valid_from"), F.lead("taken_at").over(order).alias("next"))
    found = {"_passed_over": restored.files.join(restored.failed_files(), "file_name", "left_semi").select("database", "file_name")}
    for table in sorted({s.table for s in restored.shapes}):
        rows = restored.table(table)
        columns = [c for c in rows.columns if c != "file_name"]
        held = rows.distinct().join(good, "file_name")
        # Successive numbers less their rank stay the same within an unbroken run.
        run = F.col("number") - F.row_number().over(Window.partitionBy(*columns).orderBy("number"))
        found[table] = held.withColumn("run", run).groupBy(*columns, "run").agg(
            F.min("valid_from").alias("valid_from"), F.max_by("next", "number").alias("valid_to")).drop("run")
    for name, df in found.items():
        df.write.parquet(f"{base}/{name}")
        found[name] = spark.read.schema(df.schema).parquet(f"{base}/{name}")
    return found


def user_history(spark: SparkSession, path: str) -> DataFrame:
    """Who had which role and access at what time, in every database."""
    histories = table_histories(spark, path)
    times = "valid_from timestamp_ntz, valid_to timestamp_ntz"
    return histories[USERS] if USERS in histories else spark.createDataFrame([], f"database string, {USER_COLUMNS}, {times}")


# --------------------------------------------------------------------------- reports on restored databases

def restored_tax_report(spark: SparkSession, path: str, start: str = "2025-02-01", end: str = "2025-03-01", output: str | None = None) -> DataFrame:
    """The invoice tax summary of every cleanly restored database, written as workbooks named after the databases.

    One plan serves all databases; every join includes the database, so that equal ids of others never meet.
    ``_left_out.txt`` beside the workbooks names the databases without a report.
    """
    tables = restore_script_files(spark, path)
    output = output or new_work_path(spark, "database_reports")
    sql = resources.files("ledgerlake.plans").joinpath("restored_tax_summary.sql").read_text(encoding="utf-8")
    views = {name: spark.createDataFrame([], f"database string, {columns}") for name, columns in REPORT_TABLES.items()}
    views |= {name: df.where("patched") for name, df in tables.items() if not name.startswith("_")}
    report = spark.sql(sql, args={"start": start, "end": end}, **views)
    kept = new_work_path(spark, "restored_tax_report")
    report.write.parquet(kept)
    report = spark.read.schema(report.schema).parquet(kept)
    write_routed_workbooks(spark, report, output, "database", ["invoice", "invoice_date", "order_id"],
                           expected=[r[0] for r in tables["_status"].where("patched").select("database").collect()])
    tables["_status"].where("not patched").select("database").orderBy("database").write.text(f"{output}/_left_out.txt")
    return report
