"""Registry of the library's jobs, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from quaywatch.plans.benchmarks import jobs as benchmarks
from quaywatch.plans.briefs import jobs as briefs
from quaywatch.plans.costs import jobs as costs
from quaywatch.plans.detection import jobs as detection
from quaywatch.plans.notices import jobs as notices
from quaywatch.plans.regression import jobs as regression
from quaywatch.plans.review import jobs as review
from quaywatch.plans.serving import jobs as serving
from quaywatch.plans.staging import jobs as staging
from quaywatch.plans.tracker import jobs as tracker
from quaywatch.plans.upkeep import jobs as upkeep
from quaywatch.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    *(staging, costs, serving, benchmarks),
    *(notices, review, briefs, detection, tracker, regression, streaming, upkeep),
)


def all_jobs(modules: Iterable[ModuleType] = _MODULES) -> dict[str, Job]:
    """Collect the public functions of the given modules. Each takes a SparkSession first and returns a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def table_jobs() -> dict[str, Job]:
    """Return the jobs whose only required parameters are ``spark`` and ``data_dir``."""

    def get_required_params(job: Job) -> list[str]:
        return [
            name
            for name, param in inspect.signature(job).parameters.items()
            if param.default is param.empty
        ]

    return {
        name: job
        for name, job in all_jobs().items()
        if get_required_params(job) == ["spark", "data_dir"]
    }
