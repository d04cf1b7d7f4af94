"""Column expressions. All except `extract_json_paths_with_fallback` run inside the JVM."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for calls with a column name and hashable arguments.

    Building a large expression takes thousands of Py4J calls, and a collector needs the same one
    on every refresh. Caching is safe because expressions hold no data or session state.
    """
    cached_build = lru_cache(build)

    @wraps(build)
    def wrapper(column: ColumnOrName, *args, **kwargs) -> Column:
        builder = cached_build if isinstance(column, str) else build
        return builder(column, *args, **kwargs)

    return wrapper


def chain_transforms(value: Column, *transforms: Callable[[Column], Column]) -> Column:
    """Apply transforms in order, evaluating each intermediate result only once.

    Nesting the calls would inline an expensive expression at every reference. Wrapping it in a
    single-element array binds it to a lambda variable instead.
    """
    wrapped = F.array(value)
    for transform in transforms:
        wrapped = F.transform(wrapped, transform)
    return wrapped[0]
