"""The confirm command: close the orders that hosts have completed and leave the rest open."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.commands.init import create_dry_run
from pinfold.commands.run import Run
from pinfold.operators import orders
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.sources.outputs import cluster_by_host
from pinfold.sources.store import Changes, Replace, Snapshot, Upsert


def _confirmation_changes(estate: Estate, queued: bool) -> Changes:
    open_orders = estate.state.read("open_orders", like=orders.ORDER_SCHEMA)
    if queued:
        queued_orders = orders.queued_orders(
            estate["requests"], estate.built, estate["fleet_hosts"]
        )
        closed_orders = estate.state.read("closed_orders", like=orders.ORDER_SCHEMA)
        open_orders = orders.merge_latest_orders(
            open_orders, orders.unconfirmed_orders(queued_orders, closed_orders)
        )
    order_status = materialize(
        orders.with_order_status(open_orders, estate["inventory_lines"])
    )
    still_open = order_status.where("status != 'confirmed'").select(open_orders.columns)
    return {
        "order_status": Replace(order_status),
        "open_orders": Replace(cluster_by_host(still_open)),
        "closed_orders": Upsert(
            order_status.where("status = 'confirmed'").select(open_orders.columns),
            orders.ORDER_KEY,
        ),
    }


def confirm(run: Run, queued: bool = False) -> Snapshot:
    """Reconcile ``open_orders`` with the inventory dumps; with ``queued``, first merge in queued installs and removals.

    ``closed_orders`` stores the latest confirmed order per host and name, so older requests are not reprocessed.
    """
    return run.phase("confirm", lambda estate: _confirmation_changes(estate, queued))


def confirm_host_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each fleet host's inventory dumps confirm its outstanding install and remove requests."""
    return (
        confirm(create_dry_run(spark, folder, index=True), queued=True)
        .read("order_status")
        .drop("ordered_at")
    )
