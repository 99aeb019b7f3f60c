"""Compliance audit of many workspaces' exported inventory in one Spark plan.

Each workspace is reduced to one wide row (its policy, cluster, secret-scope
and settings state), and every check is an expression over that row, so the
documents are parsed once and no inventory row reaches the driver.
"""
