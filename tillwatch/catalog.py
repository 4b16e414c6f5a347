"""Job discovery and job option parsing."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillwatch import plans, streaming
from tillwatch.model import DIMENSIONS, Dimension

Job = Callable[..., DataFrame]

_OPTION_PARSERS = {
    int: int,
    float: float,
    str | None: str,
    datetime: datetime.fromisoformat,
    date | None: date.fromisoformat,
    Sequence[int]: lambda text: [int(item) for item in text.split(",")],
    Dimension: {dimension.entity: dimension for dimension in DIMENSIONS}.__getitem__,
}


def discover_jobs() -> dict[str, Job]:
    """Return the public batch and streaming functions whose first parameters are `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if (
                    leading_params == ["spark", "data_dir"]
                    and function.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return jobs


def get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def parse_options(job: Job, assignments: Iterable[str]) -> dict[str, object]:
    """Parse `name=value` strings into a job's keyword arguments. Raise ValueError on an unknown name or invalid value."""
    supported_options = get_job_options(job)
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in supported_options:
            raise ValueError(
                f"{job.__name__} has no option '{name}'; it takes: {', '.join(supported_options) or 'none'}"
            )
        try:
            options[name] = _OPTION_PARSERS[supported_options[name].annotation](
                raw_value
            )
        except (KeyError, ValueError) as error:
            raise ValueError(
                f"'{raw_value}' is not a valid value for {name}"
            ) from error
    return options
