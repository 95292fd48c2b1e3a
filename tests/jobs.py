"""Find a job function of the library by its name."""

import importlib

MODULES = (
    "factgrid.plans.revenue",
    "factgrid.plans.reports",
    "factgrid.plans.changes",
    "factgrid.plans.quality",
    "factgrid.plans.landing",
    "factgrid.plans.publish",
    "factgrid.plans.named_tables",
    "factgrid.plans.dimension",
    "factgrid.plans.prices",
    "factgrid.plans.estimates",
    "factgrid.streaming",
)


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
