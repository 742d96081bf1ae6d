"""HTTP clients for the subject portal and the form service.

TLS certificates are verified, HTTP errors raise, and tokens are never forwarded on redirects.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession

from studyflow.plans import dictionary
from studyflow.sources.form_service import FormService
from studyflow.sources.portal import Fetch

TIMEOUT_SECONDS = 300
_BLOCK_BYTES = 1 << 20


def portal_client(base_url: str, opener: Callable = urlopen) -> Fetch:
    """Return a client for :func:`.portal.fetch_portal` that requests paths under ``base_url``."""

    def fetch(path: str, token: str) -> str:
        request = Request(f"{base_url.rstrip('/')}/{path}")
        request.add_unredirected_header("Authorization", f"token {token}")
        with opener(request, timeout=TIMEOUT_SECONDS) as response:
            return response.read().decode()

    return fetch


def form_client(url: str, opener: Callable = urlopen) -> FormService:
    """Return a client for :func:`.form_service.fetch_exports` that exports forms with labels.

    The service exports each form as one file. The export ID is a hash of the project and form, so
    each fetch overwrites the previous file.
    """

    def fetch_key_field(project: str, token: str) -> str:
        return json.loads(_fetch_metadata(url, opener, token))[0]["field_name"]

    def list_exports(project: str, form: str, token: str) -> list[int]:
        return [
            int(hashlib.sha256(repr((project, form)).encode()).hexdigest()[:15], 16)
        ]

    def download(
        project: str,
        form: str,
        token: str,
        export_id: int,
        leading_fields: Sequence[str],
    ) -> Iterator[bytes]:
        selection_params = {"forms[0]": form} | {
            f"fields[{n}]": name for n, name in enumerate(leading_fields)
        }
        format_params = {
            "format": "csv",
            "rawOrLabel": "label",
            "exportCheckboxLabel": "true",
        }
        return _post(
            url,
            opener,
            {"token": token, "content": "record", **selection_params, **format_params},
        )

    return FormService(fetch_key_field, list_exports, download)


def fetch_dictionary(
    spark: SparkSession, url: str, tokens: Mapping[str, str], opener: Callable = urlopen
) -> DataFrame:
    """Fetch each project's metadata (one small document) and return the data dictionary."""
    bodies = [
        (project, _fetch_metadata(url, opener, token))
        for project, token in tokens.items()
    ]
    return dictionary.from_metadata(
        spark.createDataFrame(bodies, "project string, body string")
    )


def _fetch_metadata(url: str, opener: Callable, token: str) -> str:
    payload = {"token": token, "content": "metadata", "format": "json"}
    return b"".join(_post(url, opener, payload)).decode()


def _post(url: str, opener: Callable, payload: Mapping[str, str]) -> Iterator[bytes]:
    with opener(
        Request(url, urlencode(payload).encode()), timeout=TIMEOUT_SECONDS
    ) as response:
        while chunk := response.read(_BLOCK_BYTES):
            yield chunk
        # Reading in chunks does not raise if the connection closes early, so check for truncation.
        if getattr(response, "length", None):
            raise ConnectionError("the form service's answer was cut off")
