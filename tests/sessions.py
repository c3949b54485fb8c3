"""Helper for running the cases of a slow parametrised test concurrently."""

import inspect
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps

# This zone has a DST gap from 02:00 to 03:00 on 2024-03-10, which must not affect any result.
TIME_ZONE = "America/New_York"


def side_by_side(test: Callable[..., None]) -> Callable[..., None]:
    """Run all selected cases of a parametrised test in threads, each with its own SparkSession.

    Planning a small Spark job uses one core and leaves the rest idle. Each case still passes or
    fails independently. The test must accept ``spark`` and must not use function-scoped fixtures.
    """
    futures = {}

    @wraps(test)
    def wrapper(request, spark, **kwargs):
        if not futures:
            with ThreadPoolExecutor(5) as pool:
                for case in (
                    item for item in request.session.items if item.function is wrapper
                ):
                    session = spark.newSession()
                    session.conf.set("spark.sql.session.timeZone", TIME_ZONE)
                    case_kwargs = kwargs | case.callspec.params
                    futures[case.nodeid] = pool.submit(
                        test, spark=session, **case_kwargs
                    )
        futures[request.node.nodeid].result()

    signature = inspect.signature(test)
    request_param = inspect.Parameter(
        "request", inspect.Parameter.POSITIONAL_OR_KEYWORD
    )
    wrapper.__signature__ = signature.replace(
        parameters=[request_param, *signature.parameters.values()]
    )
    return wrapper
