"""HTTP requests made from tasks at a fixed pace."""

import sys
import time
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle

HttpResponse = tuple[int | None, str | None]
Batches = Iterator[pd.DataFrame]


def http_get(url: str, timeout: float = 30.0) -> HttpResponse:
    """The status and body at an address. Both are None if no answer comes."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def make_rate_limited_fetcher(
    url_template: str, pause: float, get: Callable[[str], HttpResponse]
) -> Callable[[Batches], Batches]:
    """A ``mapInPandas`` function that adds ``status`` and ``body`` to rows with a provider key.

    It pauses before every request, the first included, so the pace also holds from one task to
    the next and when a task is retried. Addresses may hold a secret and never leave the task.
    """

    def ask(provider_key: str) -> HttpResponse:
        time.sleep(pause)
        return get(url_template.format(provider_key=quote(provider_key, safe="")))

    def answer(batches: Batches) -> Batches:
        for requests in batches:
            answers = [ask(key) for key in requests["provider_key"]]
            yield requests.assign(
                status=pd.array([status for status, _ in answers], dtype="Int32"),
                body=pd.array([body for _, body in answers], dtype="object"),
            )

    return answer


# Tasks carry this module with them, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
