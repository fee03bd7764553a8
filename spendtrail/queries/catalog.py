"""Registry of all predefined queries, keyed by name."""

import inspect

from spendtrail.queries import (
    anomalies,
    cleansing,
    estimates,
    facts,
    jobs,
    kpis,
    reports,
)

QUERIES = {
    name: function
    for module in (anomalies, cleansing, estimates, facts, jobs, kpis, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
