"""Test query plan properties that matter at scale: scan pruning, skew handling and broadcast size checks."""

import itertools
import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pinfold.jobs import all_jobs
from pinfold.operators import similarity
from pinfold.operators.inventories import latest_inventory
from pinfold.scale import checkpoints, joins
from pinfold.scale.ordering import with_row_number
from tests.support import to_multiset, frame, june_timestamp


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skew_sensitive(spark):
    """Return a session with the AQE skewed partition threshold lowered to a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8KB")
    return session


def test_skew_safe_join_splits_hot_key_when_plain_join_cannot(skew_sensitive, plan_of):
    df = skew_sensitive.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    min_ids = df.groupBy("key").agg(F.min("id").alias("first"))
    plain, skew_safe = (
        joined.groupBy("key").agg(F.sum(F.col("id") - F.col("first")))
        for joined in (
            df.join(min_ids, "key", "left"),
            joins.skew_safe_join(df, min_ids, "key"),
        )
    )
    assert sorted(plain.collect()) == sorted(skew_safe.collect())
    assert "skew=true" not in plan_of(plain)
    assert "skew=true" in plan_of(skew_safe)


def test_latest_inventory_splits_skewed_host_across_tasks(skew_sensitive, plan_of):
    lines = skew_sensitive.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 'huge', string(id % 2000)) AS host",
        "timestamp_seconds(id % 1) AS captured_at",
        "concat(id, ' 1-1') AS line",
        "true AS is_explicit",
    )
    installed = latest_inventory(lines)
    assert len(installed.collect()) == 60_000
    assert "skew=true" in plan_of(installed)


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        ("catalog_as_of", "LessThan(committed_at", "pushed_at"),
        ("normalize_requests", "EqualTo(kind,add)", "offered"),
        ("extract_recipe_meta", "StringEndsWith(path,/PKGBUILD)", None),
        ("triage_build_logs", "In(command", "files"),
        ("summarize_runs", "", "log"),
        ("source_usage", "", "content"),
        ("plan_installs", "", "requires"),
    ],
)
def test_scans_push_down_filters_and_prune_columns(
    spark, sample_folder, plan_of, job, pushed, unread
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(all_jobs()[job](session, sample_folder))
    assert pushed in plan
    assert not any(
        f"{unread}:" in schema for schema in re.findall(r"ReadSchema: .*", plan)
    )
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize("inline_hosts", [1_000, 2], ids=["small fleet", "large fleet"])
def test_cross_join_hosts_returns_all_pairs_without_cartesian_plan(
    spark, monkeypatch, plan_of, inline_hosts
):
    monkeypatch.setattr(joins, "MAX_INLINE_HOSTS", inline_hosts)
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    hosts = ["a", "b", "", "é"]
    result = joins.cross_join_hosts(
        spark.range(30), frame(spark, "fleet_hosts", [(host,) for host in hosts])
    )
    assert to_multiset(result) == to_multiset(list(itertools.product(hosts, range(30))))
    assert not re.search("Cartesian|NestedLoop", plan_of(result))


def test_deduplicates_stored_rows_in_one_scan_without_shuffle(spark, tmp_path, plan_of):
    path = str(tmp_path / "rows")
    spark.range(12, numPartitions=2).selectExpr(
        "id % 3 AS key", "'wide' AS text"
    ).write.parquet(path)
    result = joins.deduplicate_by_keys(
        spark.read.parquet(path).where("key > 0").select("text", "key"), ["key"]
    )
    assert plan_of(result).count("ReadSchema") == 1 and not re.search(
        r"\bExchange", plan_of(result)
    )
    assert to_multiset(result) == to_multiset([("wide", 1), ("wide", 2)])


@pytest.mark.parametrize("kind", ["parquet", "json"])
def test_deduplicates_rows_derived_from_same_source_row(spark, tmp_path, kind):
    path = str(tmp_path / "rows")
    spark.range(3).selectExpr("id AS key").write.format(kind).save(path)
    stored = spark.read.format(kind).load(path)
    joined = stored.join(frame(spark, "key long", [(0,), (1,), (1,), (2,)]), "key")
    mapped = stored.mapInArrow(
        lambda batches: (batch for batch in batches for _ in range(2)), "key long"
    )
    for df in (joined, mapped):
        assert to_multiset(joins.deduplicate_by_keys(df, ["key"])) == to_multiset(
            [(0,), (1,), (2,)]
        )


def test_tiled_join_bounds_partition_size_when_both_sides_are_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "101")
    left = session.range(1000).selectExpr("id div 990 AS key", "id AS a")
    right = session.range(100).selectExpr("0L AS key", "id AS b")
    joined = (
        joins.tiled_join(left, right, ["key"])
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert len(joined) == len(joined[["a", "b"]].drop_duplicates()) == 990 * 100
    assert joined.groupby("task").a.nunique().max() <= 4 * 50


@pytest.mark.parametrize(
    "session", ["spark", "cluster_like"], ids=["the keys are few", "the keys are many"]
)
def test_deduplication_and_pruning_are_correct_below_and_above_size_threshold(
    request, session
):
    spark = request.getfixturevalue(session)
    df = frame(spark, "text string, key int", [("a", 1), ("b", 2), ("b", 2)])
    assert to_multiset(joins.deduplicate_by_keys(df, ["key"])) == to_multiset(
        [("a", 1), ("b", 2)]
    )
    assert (
        to_multiset([("b", 2)] * 2)
        <= to_multiset(joins.prune_by_keys(df, frame(spark, "key int", [(2,), (2,)])))
        <= to_multiset(df)
    )


def test_broadcasts_only_when_measured_size_is_below_threshold(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    one_row = session.range(10_000).where("id = 0")
    for length, is_broadcast in ((10, True), (2_000, False)):
        materialized = checkpoints.materialize_with_stats(
            one_row.withColumn("texts", F.array(F.lit("x" * length)))
        )
        assert (
            "Broadcast"
            in plan_of(session.range(10_000).join(materialized.join_side, "id"))
        ) == is_broadcast


def test_task_retries_do_not_affect_row_counts_or_row_numbers(cluster_like):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is gone")

    df = cluster_like.range(0, 300, 1, 3).mapInArrow(fail_on_first_attempt, "id long")
    assert checkpoints.materialize_with_stats(df).rows == 300
    assert to_multiset(with_row_number(df, ["id"], "place")) == to_multiset(
        [(i, i + 1) for i in range(300)]
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(scope="module")
def host_sets():
    """Return package sets by host: near duplicates of three base images, exact duplicates and two near-complete sets."""
    rng = random.Random(8)
    images = [set(rng.sample(range(60), 14)) for _ in range(3)]
    package_sets = [
        rng.choice(images) ^ set(rng.sample(range(60), rng.randint(0, 3)))
        for _ in range(40)
    ]
    return {
        f"h{i}": names
        for i, names in enumerate(
            [*package_sets, set(range(90)), set(range(5, 95)), {1}, {1}]
        )
    }


@pytest.fixture
def memberships(cluster_like, monkeypatch, host_sets):
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    monkeypatch.setattr(similarity, "SHARD_NAMES", 7)
    rows = [(host, str(name)) for host, names in host_sets.items() for name in names]
    return frame(cluster_like, "host string, name string", rows)


def test_similar_hosts_finds_all_pairs_when_sets_are_sharded_and_tiled(
    memberships, host_sets
):
    pairs = itertools.combinations(sorted(host_sets.items()), 2)
    expected = [
        (a, b, len(set_a & set_b))
        for (a, set_a), (b, set_b) in pairs
        if 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
    ]
    assert to_multiset(
        similarity.find_similar_hosts(memberships), "host_a", "host_b", "n_shared"
    ) == to_multiset(expected)


def test_frequent_pair_counts_include_large_hosts_excluded_from_pair_generation(
    memberships, host_sets
):
    counts = Counter(
        pair
        for names in host_sets.values()
        for pair in itertools.combinations(sorted(map(str, names)), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
    assert to_multiset(
        similarity.find_frequent_pairs(memberships), "name_a", "name_b", "n_both"
    ) == to_multiset(expected)


def test_lookalike_requests_does_not_broadcast_name_variants(spark, inputs, plan_of):
    packages = [
        (f"package-{i:04d}", "https://forge.test/all.git", "PKGBUILD")
        for i in range(1000)
    ]
    folder = inputs(
        packages=packages,
        requests=[(1, 1, "add", "packge-0007", None, True, None, june_timestamp())],
    )
    result = all_jobs()["lookalike_requests"](spark, folder)
    assert "Broadcast" not in plan_of(result)
    assert to_multiset(result) == to_multiset([("packge-0007", "package-0007", 1)])


def test_prune_by_keys_filters_scan_when_keys_exceed_broadcast_threshold(
    spark, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    df = session.range(20_000).selectExpr("id", "sha1(string(id)) AS rev")
    keys = df.where("id % 20 = 0").select("rev")
    pruned = joins.prune_by_keys(df, keys)
    assert "Exchange hashpartitioning" not in plan_of(pruned)
    assert pruned.where("id % 20 = 0").count() == 1000 and pruned.count() < 3000
    assert to_multiset(
        joins.matching(df, checkpoints.materialize_with_stats(keys)), "rev"
    ) == to_multiset(keys)


@pytest.mark.parametrize(("limit", "is_shuffled"), [("8k", False), ("256b", True)])
def test_latest_inventory_filters_scan_when_dump_keys_exceed_broadcast_threshold(
    spark, plan_of, limit, is_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = session.range(9_000).selectExpr(
        "string(nullif(id % 1000, 0)) AS host",
        "timestamp_seconds(id DIV 3000) AS captured_at",
        "concat(id, ' 1-1') AS line",
        "true AS is_explicit",
    )
    installed = latest_inventory(lines)
    assert ("hashpartitioning(_route" in plan_of(installed)) == is_shuffled
    assert to_multiset(installed, "host", "name") == to_multiset(
        [(str(i % 1000), str(i)) for i in range(6_000, 9_000) if i % 1000]
    )
