import datetime
import io
import json
import uuid
from urllib.error import HTTPError
from urllib.parse import parse_qsl

from studyflow.jobs import tables
from studyflow.jobs.staging import stage_all
from studyflow.plans import dictionary
from studyflow.sources import http
from tests.helpers import row_multiset, fields

# The tokens and URLs are dummy test values.
TOKEN = "made-up-token"
URL = "https://service.invalid/api/"


def make_fake_portal(responses, log_dir):
    """Return a fake client that serves ``responses`` and logs each request to a file in ``log_dir``."""

    def fetch(path, token):
        (log_dir / uuid.uuid4().hex).write_text(path)
        if token != TOKEN or path not in responses:
            raise HTTPError(path, 503, f"refused {token}", None, None)
        return responses[path]

    return fetch


def test_http_clients_send_token_in_header_or_body_not_url():
    sent_requests = []

    def opener(request, timeout):
        sent_requests.append(request)
        return io.BytesIO("é".encode())

    assert http.portal_client(URL, opener)("protocols/1/data_sources/", TOKEN) == "é"
    client = http.form_client(URL, opener)
    (export_id,) = client.list_exports("p", "diary", TOKEN)
    assert (
        b"".join(client.download("p", "diary", TOKEN, export_id, ["pid", "ev"]))
        == "é".encode()
    )
    assert [request.full_url for request in sent_requests] == [
        URL + "protocols/1/data_sources/",
        URL,
    ]
    assert sent_requests[0].unredirected_hdrs == {"Authorization": f"token {TOKEN}"}
    payload = dict(parse_qsl(sent_requests[1].data.decode()))
    assert (payload["token"], payload["forms[0]"], payload["rawOrLabel"]) == (
        TOKEN,
        "diary",
        "label",
    )
    assert (payload["fields[0]"], payload["fields[1]"]) == ("pid", "ev")


def test_dictionary_is_built_from_project_metadata(spark):
    field_metadata = [
        ("record_id", "text", ""),
        ("intro", "descriptive", ""),
        ("meds", "checkbox", "1, Iron | 2, Biologic, infused"),
        ("fasting", "yesno", ""),
        ("bmi", "calc", "max([a], [b])"),
    ]
    keys = ("field_name", "field_type", "select_choices_or_calculations")
    body = json.dumps(
        [dict(zip(keys, field), form_name="f") for field in field_metadata]
    ).encode()
    dictionary_df = http.fetch_dictionary(
        spark, URL, {"p": TOKEN}, lambda *_, **__: io.BytesIO(body)
    )
    assert row_multiset(
        dictionary_df, "field_name", "field_type", "choices.label"
    ) == row_multiset(
        [
            ("meds", "checkbox", ["Iron", "Biologic, infused"]),
            ("fasting", "choice", ["Yes", "No"]),
            ("bmi", "text", []),
        ]
    )
    (form,) = dictionary.collect_all_forms(dictionary_df)
    assert form.columns[0] == "record_id"
    assert form.columns[2:-1] == ("meds___1", "meds___2", "fasting", "bmi")
