"""Registry mapping query names to their functions."""

from inspect import getmembers, isfunction

from quaymark.queries import dashboard, kpis, layers, models, quality, updates

QUERIES = {
    name: function
    for module in (kpis, dashboard, quality, layers, updates, models)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
