"""Dry-run reports of the requirements that build and install commands would issue to builders and hosts.

Each command runs on its own scratch store and executes only the phases needed for the result. The catalog's recipes
are read once and shared, so each command reads only the recipes that it pins itself.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.add import add
from pinfold.commands.build import collect_builds, install_builds
from pinfold.commands.init import create_dry_run
from pinfold.commands.run import Run, Selection
from pinfold.commands.upgrade import collect_upgrades, install_upgrades
from pinfold.operators.catalog import queued_targets
from pinfold.plans.estate import Estate
from pinfold.sources.store import Replace, Snapshot


def _queued_builds(run: Run) -> Selection:
    return Selection(queued_targets(run.estate()["requests"], "build"))


def _newly_added(run: Run) -> Selection:
    return Selection(
        add(run, run.estate()["requests"])
        .read("added")
        .withColumn("forced", F.lit(False))
    )


def _run_concurrently(
    spark: SparkSession, folder: str, table: str, **commands: Callable[[Run], Snapshot]
) -> DataFrame:
    """Run the commands and union their ``table`` outputs, tagged with a ``command`` column.

    The commands are independent and consist of small jobs, so they run concurrently.
    """
    requirement_lists = Estate(spark, folder).requirement_lists

    def run_command(name: str) -> DataFrame:
        run = create_dry_run(spark, folder, catalog=True, index=True)
        run.phase("recipes", lambda _: {"recipe_lists": Replace(requirement_lists)})
        return commands[name](run).read(table).select(F.lit(name).alias("command"), "*")

    with ThreadPoolExecutor(len(commands)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_command), name)
            for name in commands
        ]
        return reduce(DataFrame.union, (future.result() for future in futures))


def roll_out_with_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rollout plans of upgrade, build and add by host and wave, including the new recipes' requirements."""
    all_packages = Selection(everything=True)
    return _run_concurrently(
        spark,
        folder,
        "rollout_plan",
        upgrade=lambda run: install_upgrades(
            run, collect_upgrades(run, all_packages, requirements=False)
        ),
        build=lambda run: install_builds(
            run, collect_builds(run, _queued_builds(run), requirements=False)
        ),
        add=lambda run: install_builds(
            run, collect_builds(run, _newly_added(run), requirements=False)
        ),
    )


def provision_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each build's wave and the packages each builder would install for it, for build and upgrade."""
    provisions = _run_concurrently(
        spark,
        folder,
        "provisions",
        build=lambda run: collect_builds(run, _queued_builds(run)),
        upgrade=lambda run: collect_upgrades(run, Selection(everything=True)),
    )
    return provisions.drop("to_remove")
