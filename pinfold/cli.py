"""Command-line interface. Each subcommand validates its arguments and calls one library function."""

import argparse
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pinfold import __version__
from pinfold.commands import (
    add,
    build,
    bundle,
    confirm,
    init,
    install,
    merge,
    publish,
    queue,
    remove,
    restore,
    review,
    update,
    upgrade,
)
from pinfold.commands.failures import failures_between
from pinfold.commands.run import Run, Selection, UsageError
from pinfold.jobs import all_jobs, summary, writes_own_output
from pinfold.operators.catalog import queued_targets
from pinfold.operators.listings import NoRequirementsError
from pinfold.plans import ingestion
from pinfold.plans.estate import Estate
from pinfold.plans.fleet import list_packages
from pinfold.session import start_session
from pinfold.settings import CONFIG_PREFIX, Settings, parse_instant
from pinfold.sources import dumps
from pinfold.sources.feeds import read_table_stream
from pinfold.sources.outputs import export
from pinfold.sources.store import Snapshot, Store, StoreError
from pinfold.sources.tables import SchemaMismatch, table_path, write_table
from pinfold.streaming.builds import (
    follow_approvals,
    follow_build_health,
    follow_publications,
)
from pinfold.streaming.catalog import follow_add_requests, follow_journal
from pinfold.streaming.fetches import follow_outages, follow_upstream
from pinfold.streaming.inventories import follow_inventories
from pinfold.streaming.sink import run_available_now

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], int | None]

INPUT_ERRORS = (SchemaMismatch, NoRequirementsError, init.InvalidCatalog)
EXPECTED_ERRORS = (
    UsageError,
    StoreError,
    *INPUT_ERRORS,
    FileExistsError,
    FileNotFoundError,
)

# Non-zero exit codes. 75 is EX_TEMPFAIL, the conventional code for "try again later".
FAILED, WAITING = 1, 75

KEY_HINT = "; import the signing key and build again"
FAILURE_LINE = (
    f"printf('failed: %s (%s%s)', argument, reason, if(needs_key, '{KEY_HINT}', ''))"
)
# Table name -> SQL expression for the message printed per row when a command writes that table.
NOTE_LINES = {
    "blocked_transactions": "'blocked by: ' || name",
    "unsupplied": "'nothing supplies: ' || name",
    "doubtful_builds": "printf('doubtful: %s (%s)', name, concat_ws(' ', problem, requirement))",
    "held_builds": "printf('held back: %s (%s)', name, concat_ws(' by ', status, blocked_by))",
}

# Sink table -> (stream function, source feeds, whether it needs the other input tables).
STREAMS = {
    "replica": (follow_journal, ["catalog_journal"], False),
    "admissions": (follow_add_requests, ["requests"], True),
    "installed": (follow_inventories, ["inventory_lines"], False),
    "index": (follow_publications, ["run_results"], False),
    "build_health": (follow_build_health, ["run_results"], False),
    "approval_matches": (follow_approvals, ["requests", "run_results"], False),
    "upstream_alerts": (follow_upstream, ["head_fetches"], True),
    "fetch_outages": (follow_outages, ["head_fetches"], False),
}

OPTIONS = {
    "names": {"nargs": "*", "metavar": "NAME", "help": "packages to work on"},
    "--input": {"required": True, "help": "folder of the input tables"},
    "--store": {"required": True, "help": "folder of the store"},
    "--output": {
        "required": True,
        "help": "folder to write tables to; nothing in it is overwritten",
    },
    "--bundle": {"required": True, "help": "folder of the bundle"},
    "--run": {"help": "id of this call; give it again to resume after a stop"},
    "--all": {"action": "store_true", "help": "every package in the catalog"},
    "--queued": {
        "action": "store_true",
        "help": "this command's rows of the requests table",
    },
    "--force": {"action": "store_true", "help": "also what is up to date"},
    "--install": {
        "action": "store_true",
        "help": "go on to install each call of which all packages built",
    },
    "--bare": {
        "action": "store_true",
        "help": "leave out the requirements that builders and hosts would need first",
    },
    "--since": {
        "type": parse_instant,
        "help": "count build results from this time on (default: now)",
    },
    "--approve": {
        "metavar": "OFFER",
        "help": "first record a yes to this revision of the named packages",
    },
    "--decline": {
        "metavar": "OFFER",
        "help": "first record a no to this revision of the named packages",
    },
    "--vcs": {
        "action": "store_true",
        "help": "the offer is a version of a VCS package, not a revision",
    },
}


def _selection_from_args(run: Run, args: Arguments) -> Selection:
    names = args.names
    if getattr(args, "queued", False):
        if names:
            raise UsageError("give either names or --queued")
        names = queued_targets(run.estate()["requests"], args.command)
    options = {
        name: getattr(args, name)
        for name in ("force", "since")
        if getattr(args, name, None)
    }
    return Selection(names, args.all, **options)


def _add(run: Run, args: Arguments) -> Snapshot:
    if args.queued and args.locators:
        raise UsageError("give either locators or --queued")
    locators = run.estate()["requests"] if args.queued else args.locators
    return add.add(
        run,
        locators,
        args.approve or None,
        args.install,
        args.rev,
        requirements=not args.bare,
    )


def _build(run: Run, args: Arguments) -> Snapshot:
    return build.build(
        run, _selection_from_args(run, args), args.install, requirements=not args.bare
    )


def _install(run: Run, args: Arguments) -> Snapshot:
    if not args.requirements:
        return install.install(
            run, _selection_from_args(run, args), requirements=not args.bare
        )
    if args.bare:
        raise UsageError("give either --requirements or --bare")
    return install.install_with_requirements(run, _selection_from_args(run, args))


def _update(run: Run, args: Arguments) -> Snapshot:
    return update.update(run, _selection_from_args(run, args))


def _upgrade(run: Run, args: Arguments) -> Snapshot:
    return upgrade.upgrade(
        run, _selection_from_args(run, args), requirements=not args.bare
    )


def _answers_from_args(args: Arguments) -> list[review.Answer]:
    if not (revision := args.approve or args.decline):
        return []
    if not args.names or args.approve and args.decline:
        raise UsageError(
            "an answer is either --approve or --decline, for packages given by name"
        )
    return [
        review.Answer(
            "vcs" if args.vcs else "recipe", name, revision, bool(args.approve)
        )
        for name in args.names
    ]


def _review(run: Run, args: Arguments) -> Snapshot:
    return review.review(run, _selection_from_args(run, args), _answers_from_args(args))


def _make_review_handler(command: Callable[[Run, Arguments], Snapshot]) -> Handler:
    def review_then_run(run: Run, args: Arguments) -> Snapshot:
        if _answers_from_args(args):
            _review(run, args)
        return command(run, args)

    return _make_store_handler(review_then_run)


def _restore(run: Run, args: Arguments) -> Snapshot:
    return restore.restore(run, args.point)


def _print_tables(snapshot: Snapshot, names: Iterable[str] | None = None) -> None:
    print(f"version {snapshot.version}")
    for name in sorted(snapshot.tables if names is None else names):
        paths = snapshot.locations(name)
        print(f"  {name}: {paths[0] if len(paths) == 1 else f'{len(paths)} folders'}")


def _print_lines(df: DataFrame, line_expr: str) -> int:
    """Print the distinct values of a SQL expression and return their count, fetching one partition at a time."""
    n_lines = 0
    for n_lines, (text,) in enumerate(
        df.selectExpr(f"{line_expr} AS line").distinct().sort("line").toLocalIterator(),
        1,
    ):
        print(text)
    return n_lines


def _report_verdicts(verdicts: DataFrame) -> int:
    counts = dict(verdicts.groupBy("verdict").count().collect()) or {"no_updates": 1}
    for verdict, n_calls in sorted(counts.items()):
        print(f"verdict: {verdict}" + f" ({n_calls} calls)" * (n_calls > 1))
    return (
        FAILED
        if counts.keys() & {"partial", "none"}
        else WAITING if "waiting" in counts else 0
    )


def _report_run(run: Run, before: Snapshot, after: Snapshot) -> int:
    """Print the run summary and all failures. Only verdicts and blocked transactions affect the exit code."""
    changed_tables = after.changed_since(before)
    _print_tables(after, changed_tables)
    exit_code = (
        _report_verdicts(after.read("verdicts")) if "verdicts" in changed_tables else 0
    )
    if (failures := failures_between(before, after, run.estate())) is not None:
        _print_lines(failures, FAILURE_LINE)
    note_counts = {
        table: _print_lines(after.read(table), expr)
        for table, expr in NOTE_LINES.items()
        if table in changed_tables
    }
    return FAILED if note_counts.get("blocked_transactions") else exit_code


def _make_store_handler(command: Callable[[Run, Arguments], Snapshot]) -> Handler:
    def handle(spark: SparkSession, args: Arguments) -> int:
        store = Store(spark, args.store)
        run = Run(store, args.input, args.run) if args.run else Run(store, args.input)
        before = run.start()
        print(f"run {run.run_id}", flush=True)
        return _report_run(run, before, command(run, args))

    return handle


def _make_selection_handler(command: Callable[[Run, Selection], Snapshot]) -> Handler:
    return _make_store_handler(
        lambda run, args: command(run, _selection_from_args(run, args))
    )


def _init(spark: SparkSession, args: Arguments) -> None:
    estate = Estate(spark, args.input) if args.input else None
    initial_tables = (estate.packages, estate.built) if estate else ()
    _print_tables(init.init(spark, args.store, *initial_tables).latest())


def _list(spark: SparkSession, args: Arguments) -> None:
    list_packages(
        Estate(spark, args.input, Store(spark, args.store).latest()), args.output
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    estate = Estate(spark, args.input, Store(spark, args.store).latest())
    bundle.write_bundle(estate, Selection(args.names, args.all), args.bundle)
    not_exported = Store(spark, args.bundle).latest().read("not_exported")
    _print_lines(not_exported, "printf('not exported: %s (%s)', name, status)")


def _verify(spark: SparkSession, args: Arguments) -> None:
    print(
        f"{bundle.read_bundle(spark, args.bundle).count()} packages are as they were exported"
    )


def _show(spark: SparkSession, args: Arguments) -> None:
    store = Store(spark, args.store)
    snapshot = store.latest() if args.at_version is None else store.at(args.at_version)
    if args.table:
        snapshot.read(args.table).show(args.rows, truncate=False)
    else:
        _print_tables(snapshot)


def _report(spark: SparkSession, args: Arguments) -> None:
    job = all_jobs()[args.job]
    if writes_own_output(job):
        job(spark, args.input, output=args.output)
    else:
        export(spark, args.output, **{args.job: job(spark, args.input)})


def _ingest(spark: SparkSession, args: Arguments) -> None:
    if args.kind == "listing":
        lines = write_table(
            dumps.read_listing(spark, args.source), args.output, "repo_lines"
        )
        ingestion.load_listing(lines, Settings.of(spark).local_repository, args.output)
    elif args.kind == "inventories":
        lines = write_table(
            dumps.read_inventories(spark, args.source), args.output, "inventory_lines"
        )
        ingestion.load_inventories(lines, args.output)
    elif args.manifest:
        files = write_table(
            dumps.read_snapshots(spark, args.source, args.manifest),
            args.output,
            "tree_files",
        )
        ingestion.load_trees(files, args.output)
    else:
        raise UsageError("trees need a --manifest")


def _follow(spark: SparkSession, args: Arguments) -> None:
    make_writer, feeds, needs_estate = STREAMS[args.table]
    store = Store(spark, args.store)
    streams = [
        read_table_stream(
            spark, table_path(args.input, feed), feed, args.files_per_batch
        )
        for feed in feeds
    ]
    extra_args = [Estate(spark, args.input, store.latest())] if needs_estate else []
    writer = make_writer(*streams, store, *extra_args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def make_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="pinfold", description="Reconcile a package catalog with its fleet."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=f"a Spark or {CONFIG_PREFIX}* setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, handler: Handler | None, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    store_opts = ("--store", "--input", "--run")
    package_opts = ("names", "--all", *store_opts)

    init_parser = add_command("init", "set up a store", _init, "--store")
    init_parser.add_argument(
        "--input", help="load the catalog and the binary index from these tables"
    )
    add_command(
        "list",
        "list every approved package on every host",
        _list,
        "--store",
        "--input",
        "--output",
    )
    install_opts = ("--install", "--bare")
    add_parser = add_command(
        "add",
        "admit packages to the catalog",
        _make_store_handler(_add),
        "--queued",
        *install_opts,
        *store_opts,
    )
    add_parser.add_argument("locators", nargs="*", metavar="SOURCE[#FOLDER][!NAME]")
    add_parser.add_argument(
        "--approve",
        action="store_true",
        help="the recipes have been read and are accepted",
    )
    add_parser.add_argument(
        "--rev",
        help="the revision that was read; a head that has moved on stays pending",
    )
    review_opts = ("--approve", "--decline", "--vcs", *package_opts)
    force_opts = ("--queued", "--force", *package_opts)
    add_command(
        "review",
        "write the diffs on offer and record answers",
        _make_store_handler(_review),
        *review_opts,
    )
    add_command(
        "update",
        "move the pins whose changes were approved",
        _make_review_handler(_update),
        *review_opts,
    )
    add_command(
        "schedule",
        "order the due builds into waves",
        _make_selection_handler(build.schedule),
        "--since",
        *package_opts,
    )
    add_command(
        "build",
        "plan, collect and publish builds",
        _make_store_handler(_build),
        *install_opts,
        "--since",
        *force_opts,
    )
    install_parser = add_command(
        "install",
        "roll packages out",
        _make_store_handler(_install),
        "--bare",
        *force_opts,
    )
    install_parser.add_argument(
        "--requirements",
        action="store_true",
        help="on each host, all that they need or nothing",
    )
    add_command(
        "upgrade",
        "update, rebuild and install",
        _make_review_handler(_upgrade),
        "--bare",
        *review_opts,
    )
    confirm_handler = _make_store_handler(
        lambda run, args: confirm.confirm(run, args.queued)
    )
    add_command(
        "confirm",
        "close the orders that dumps show as carried out",
        confirm_handler,
        "--queued",
        *store_opts,
    )
    add_command(
        "export",
        "bundle pinned recipe folders",
        _export,
        "names",
        "--all",
        "--store",
        "--input",
        "--bundle",
    )
    add_command(
        "verify", "check a bundle against its fingerprints", _verify, "--bundle"
    )
    add_command(
        "remove",
        "remove packages everywhere",
        _make_selection_handler(remove.remove),
        "--queued",
        *package_opts,
    )
    add_command(
        "drop",
        "take packages out of the catalog and the index only",
        _make_selection_handler(remove.drop),
        *package_opts,
    )
    restore_parser = add_command(
        "restore",
        "go back to an earlier lock",
        _make_store_handler(_restore),
        *store_opts,
    )
    point_group = restore_parser.add_mutually_exclusive_group(required=True)
    point_group.add_argument(
        "--before",
        dest="point",
        type=parse_instant,
        metavar="TIME",
        help="the lock just before then",
    )
    point_group.add_argument(
        "--seq",
        dest="point",
        type=int,
        metavar="SEQ",
        help="the lock after this entry of the feed",
    )
    queue_handler = _make_store_handler(
        lambda run, args: queue.work_queue(run, requirements=not args.bare)
    )
    add_command(
        "queue",
        "apply all queued requests in order",
        queue_handler,
        "--bare",
        *store_opts,
    )
    for name, help_text, action in (
        ("publish", "publish new build results to the index", publish.publish),
        (
            "refresh",
            "take new dumps into the fleet's stored state",
            install.refresh_fleet,
        ),
        ("merge", "merge newly arrived changes into the catalog", merge.merge),
        ("sync", "make the catalog what the whole change feed says", restore.sync),
    ):
        add_command(
            name,
            help_text,
            _make_store_handler(lambda run, _, action=action: action(run)),
            *store_opts,
        )

    follow_parser = add_command(
        "follow", "keep a table current from its feeds", _follow, "--store", "--input"
    )
    follow_parser.add_argument("table", choices=STREAMS)
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute' (default: catch up)",
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    show_parser = add_command(
        "show", "list a store's tables, or print the start of one", _show, "--store"
    )
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--at-version", type=int)
    show_parser.add_argument("--rows", type=int, default=20)
    ingest_parser = add_command(
        "ingest", "load raw text dumps or checked-out trees", _ingest, "--output"
    )
    ingest_parser.add_argument("kind", choices=["listing", "inventories", "trees"])
    ingest_parser.add_argument("source")
    ingest_parser.add_argument(
        "--manifest", help="for trees: a CSV file of snapshot, git_url and rev"
    )
    report_parser = add_command(
        "report", "run a job and write its tables", _report, "--input", "--output"
    )
    report_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    add_command("jobs", "list the jobs that report can run", None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    args = make_parser().parse_args(argv)
    if args.command == "jobs":
        print("\n".join(f"{name}: {summary(job)}" for name, job in all_jobs().items()))
        return 0
    try:
        return args.handler(start_session(dict(args.conf)), args) or 0
    except EXPECTED_ERRORS as error:
        print(
            f"pinfold {args.command}: {type(error).__name__}: {error}", file=sys.stderr
        )
        return FAILED
