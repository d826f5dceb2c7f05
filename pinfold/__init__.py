"""Reconcile a version-locked package catalog with its sources, its builds and a fleet of machines.

Every package has four states: what is available in its source repository (upstream), the revision a reviewer
accepted (approved), the version in the binary index (built) and the version on each machine
(installed). The jobs in this package detect drift between these states and record the decisions that resolve it.
"""

__version__ = "0.1.0"
