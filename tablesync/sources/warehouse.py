"""Options for a cloud data warehouse read or write through its Spark connector.

The connector itself (``format("snowflake")``) must be on the classpath of
the cluster; this module only maps a job's database, schema and warehouse to
the connector's option names.  Connection details (URL, user, role, key)
come from the job's reader or writer options.
"""

from __future__ import annotations

from typing import Any


def warehouse_options(spec: Any) -> dict[str, str]:
    """Connector options from a Source or Target with database/schema/warehouse."""
    opts = dict(spec.options)
    for attr, key in (("database", "sfDatabase"), ("schema", "sfSchema"), ("warehouse", "sfWarehouse")):
        value = getattr(spec, attr, None)
        if value:
            opts[key] = value
    return opts
