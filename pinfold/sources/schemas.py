"""Schema definitions for the input tables. See ``docs/tables.md`` for column descriptions."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(StringType())
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, since Parquet reads do not enforce non-null constraints."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "packages": table(
        name=STRING, git_url=STRING, pkgbuild_path=STRING, pinned_rev=STRING
    ),
    "fleet_hosts": table(host=STRING, site=STRING),
    "inventory_lines": table(
        host=STRING,
        captured_at=TIMESTAMP,
        line=STRING,
        is_explicit=BOOLEAN,
        received_at=TIMESTAMP,
    ),
    "repo_lines": table(line_no=LONG, line=STRING, requires=STRING_ARRAY),
    "requests": table(
        seq=LONG,
        call_id=LONG,
        kind=STRING,
        argument=STRING,
        offered=STRING,
        approved=BOOLEAN,
        forced=BOOLEAN,
        requested_at=TIMESTAMP,
    ),
    "registry_replies": table(
        reply_id=LONG, queried=STRING, body=STRING, fetched_at=TIMESTAMP
    ),
    "tree_files": table(git_url=STRING, rev=STRING, path=STRING, content=BINARY),
    "head_fetches": table(
        fetch_id=LONG, git_url=STRING, head_rev=STRING, fetched_at=TIMESTAMP
    ),
    "recipe_probes": table(
        probe_id=LONG,
        name=STRING,
        rev=STRING,
        version=STRING,
        outputs=STRING_ARRAY,
        probed_at=TIMESTAMP,
    ),
    "run_results": table(
        run_id=LONG,
        pos=INT,
        command=STRING,
        name=STRING,
        exit_code=INT,
        log=STRING,
        files=STRING_ARRAY,
        host=STRING,
        started_at=TIMESTAMP,
        duration_ms=LONG,
    ),
    "artifacts": table(path=STRING, size_bytes=LONG, modified_at=TIMESTAMP),
    "catalog_journal": table(
        seq=LONG,
        name=STRING,
        op=STRING,
        git_url=STRING,
        pkgbuild_path=STRING,
        pinned_rev=STRING,
        committed_at=TIMESTAMP,
        pushed_at=TIMESTAMP,
    ),
}

# The three tables present in every store. Unlike in the feed, journal entries for different packages may share a seq.
STORE_SCHEMAS = {
    "catalog": INPUT_SCHEMAS["packages"],
    "journal": INPUT_SCHEMAS["catalog_journal"],
    "index": table(name=STRING, version=STRING, run_id=LONG, pos=INT, place=INT),
}
