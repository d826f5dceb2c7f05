"""Commands that modify a store: init, add, update, build, install, upgrade, remove and restore.

Commands only make and record decisions. They never fetch, compile, install or delete software: builders and
hosts consume the work lists that a command commits, and report results through the input tables.

Each module provides the command itself, which takes a :class:`~pinfold.commands.run.Run`, and a
dry-run variant that takes a session and an input directory, processes the queued requests against a
scratch store and returns the result.
"""
