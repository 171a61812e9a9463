"""Registry of all reports, keyed by function name."""

import inspect

from stowline.plans import (
    flights,
    privacy,
    quality,
    reviews,
    shop,
    store,
    stored,
    streams,
    wholesale,
)

REPORTS = {
    name: function
    for module in (
        shop,
        wholesale,
        quality,
        privacy,
        reviews,
        flights,
        store,
        stored,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
