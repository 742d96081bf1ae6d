"""Decode raw responses from the subject portal.

Each protocol has a listing of data sources. Each source returns an envelope containing subjects and
their records in external systems. A path may have been fetched many times; unless noted otherwise,
functions use its latest successful response, even if that response cannot be decoded.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from studyflow.functions.expressions import first_match, let
from studyflow.functions.json_bodies import json_decode, json_integer, json_text
from studyflow.operators.rows import first_per_key, union_all

HTTP_OK = 200
UNDECODABLE = "undecodable"
UNANSWERED = "unanswered"

LISTING_SCHEMA = """array<struct<
    id: bigint,
    protocol: string,
    datasource: struct<
        id: bigint, name: string, url: string, desc_help: string, description: string,
        ehb_service_es_id: bigint>,
    path: string,
    driver: bigint,
    display_label: string,
    max_records_per_subject: bigint,
    authorized: boolean>>"""

ENVELOPE_SCHEMA = """struct<
    count: bigint,
    subjects: array<struct<
        id: bigint, first_name: string, last_name: string, organization_id: bigint,
        organization_subject_id: string, dob: string, modified: string, created: string,
        external_records: array<struct<
            record_id: string, subject_id: bigint, external_system_id: bigint, modified: string,
            created: string, path: string, id: bigint, label_id: bigint>>>>>"""


@dataclass(frozen=True)
class Endpoint:
    """A portal URL path template with a single numeric parameter named ``id_name``."""

    before: str
    after: str
    id_name: str

    def path(self) -> Column:
        """Build the URL path from the ``id_name`` column."""
        return F.concat(
            F.lit(self.before), F.col(self.id_name).cast("string"), F.lit(self.after)
        )

    def requests(self, responses: DataFrame) -> DataFrame:
        """Return this endpoint's responses, including failures, with the id parsed from the path."""
        path_id = F.regexp_extract(
            "url_path", rf"\A{self.before}(0|-?[1-9]\d*){self.after}\z", 1
        )
        return (
            responses.filter(F.col("url_path").startswith(self.before))
            .withColumn(self.id_name, path_id.try_cast("bigint"))
            .filter(F.col(self.id_name).isNotNull())
        )

    def successes(self, responses: DataFrame) -> DataFrame:
        """Return this endpoint's successful responses, including older ones and duplicates."""
        return self.requests(responses.filter(F.col("http_status") == HTTP_OK))

    def history(self, responses: DataFrame) -> DataFrame:
        """Return this endpoint's successful responses, deduplicated by ``response_id``."""
        return self.successes(responses).dropDuplicates(["response_id"])

    def latest(self, responses: DataFrame) -> DataFrame:
        """Return the latest successful response for each of this endpoint's paths."""
        return first_per_key(
            self.successes(responses), [self.id_name], latest_first_order()
        )


LISTINGS = Endpoint("protocols/", "/data_sources/", "protocol_id")
ENVELOPES = Endpoint("protocoldatasources/", "/subjects/", "source_id")


def latest_first_order() -> list[Column]:
    """Return sort keys that order responses by descending fetch time, breaking ties by id."""
    return [F.desc("fetched_at"), F.desc("response_id")]


def decode_listings(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``decoded`` array of sources, which is null if decoding fails."""
    return _with_decoded(responses, _listing_decoder())


def decode_envelopes(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``decoded`` envelope struct, which is null if decoding fails."""
    return _with_decoded(responses, _envelope_decoder())


def explode_listings(listings: DataFrame) -> DataFrame:
    """Explode decoded listings to one row per source, keeping duplicate and unauthorized ones."""
    source = F.col("source")
    return listings.select(
        "protocol_id", F.posexplode("decoded").alias("place", "source")
    ).select(
        "protocol_id",
        (F.col("place") + 1).alias("source_no"),
        json_integer(source["id"]).alias("source_id"),
        json_integer(source["datasource"]["ehb_service_es_id"]).alias(
            "external_system_id"
        ),
        json_text(source["display_label"]).alias("display_label"),
        json_integer(source["max_records_per_subject"]).alias(
            "max_records_per_subject"
        ),
        F.coalesce(source["authorized"], F.lit(False)).alias("authorized"),
    )


def protocol_sources(responses: DataFrame) -> DataFrame:
    """Return the current data sources for each protocol."""
    return explode_listings(decode_listings(LISTINGS.latest(responses)))


def count_listings(sources: DataFrame) -> DataFrame:
    """Count the ``listings`` per ``source_id``."""
    return sources.groupBy("source_id").agg(F.count("*").alias("listings"))


def listed_envelopes(
    responses: DataFrame, how: str = "inner", sources: DataFrame | None = None
) -> DataFrame:
    """Decode each listed source's latest envelope once, regardless of its ``listings`` count.

    With ``how="left"``, sources with no successful response are kept with a null ``response_id``.
    Pass ``sources`` to reuse an existing :func:`protocol_sources` result.
    """
    counts = count_listings(protocol_sources(responses) if sources is None else sources)
    return decode_envelopes(counts.join(ENVELOPES.latest(responses), "source_id", how))


def summarize_envelopes(responses: DataFrame) -> DataFrame:
    """Report each listed source as missing, undecodable or ok, with declared and actual counts."""
    envelope = F.col("decoded")
    subjects = envelope["subjects"]
    record_count = F.aggregate(
        subjects,
        F.lit(0).cast("bigint"),
        lambda acc, subject: acc
        + json_integer(F.array_size(subject["external_records"])),
    )
    error_rules = {
        "missing": F.col("response_id").isNull(),
        UNDECODABLE: envelope.isNull(),
    }
    counts = {
        "declared_count": envelope["count"],
        "subjects": F.array_size(subjects).cast("bigint"),
        "records": record_count,
    }
    return listed_envelopes(responses, "left").select(
        "source_id",
        "listings",
        "response_id",
        first_match(error_rules, "ok").alias("outcome"),
        *(
            F.when(envelope.isNotNull(), json_integer(n)).alias(name)
            for name, n in counts.items()
        ),
    )


def undecodable_bodies(decoded: DataFrame) -> DataFrame:
    """List undecodable responses, omitting their bodies because they may contain subject names."""
    return decoded.filter(F.col("decoded").isNull()).select(
        "response_id", "url_path", F.lit(UNDECODABLE).alias("reason")
    )


def expected_path_statuses(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``answered`` flag for each requested listing and each source path."""
    url_path = F.col("url_path")
    succeeded = F.col("http_status").eqNullSafe(HTTP_OK)
    dfs = (
        LISTINGS.requests(responses).select(url_path, F.lit("listing"), succeeded),
        responses.select(url_path, F.lit(None), succeeded),
        sources.select(ENVELOPES.path(), F.lit("source"), F.lit(False)),
    )
    paths = union_all(df.toDF("url_path", "kind", "answered") for df in dfs)
    agg_exprs = (F.max("kind").alias("kind"), F.bool_or("answered").alias("answered"))
    return paths.groupBy("url_path").agg(*agg_exprs).filter(F.col("kind").isNotNull())


def subject_entries(envelopes: DataFrame) -> DataFrame:
    """Explode decoded envelopes to one row per subject, preserving the other input columns."""
    return _explode_subjects(envelopes).filter(F.col("subject_no").isNotNull())


def external_records(envelopes: DataFrame) -> DataFrame:
    """Explode decoded envelopes to one row per external record, dropping subject names.

    An envelope that could not be decoded produces one row flagged ``undecodable``, so a single
    pass finds both the records and the malformed bodies.
    """
    subjects = _explode_subjects(
        envelopes.withColumn("undecodable", F.col("decoded").isNull())
    )
    record = F.col("record")
    return (
        subjects.select(
            "*", F.posexplode_outer("external_records").alias("record_no", "record")
        )
        .filter(F.col("record_no").isNotNull() | F.col("undecodable"))
        .withColumns(
            {
                "external_system_id": json_integer(record["external_system_id"]),
                "record_id": json_text(record["record_id"]),
                "created": json_text(record["created"]),
            }
        )
        .drop("first_name", "last_name", "external_records", "record")
    )


def _with_decoded(responses: DataFrame, decoder: Column) -> DataFrame:
    """Decode each body once, using a generator so predicate pushdown cannot duplicate the decoder.

    Spark scales size estimates by row width at projections but not at generators, so the wide
    decoded value is projected first. Otherwise, the size of fields extracted downstream is
    underestimated by a factor of hundreds, and an entire crosswalk gets broadcast.
    """
    wrapped = responses.withColumn("decoded", F.array(decoder)).drop("body")
    return wrapped.withColumn("decoded", F.explode_outer("decoded"))


@cache
def _listing_decoder() -> Column:
    """Build the listing decoder, a large expression cached across plans and micro-batches."""
    return let(
        json_decode(F.col("body"), DataType.fromDDL(LISTING_SCHEMA)),
        lambda sources: F.when(F.forall(sources, F.isnotnull), sources),
    )


@cache
def _envelope_decoder() -> Column:
    return json_decode(F.col("body"), DataType.fromDDL(ENVELOPE_SCHEMA))


def _explode_subjects(envelopes: DataFrame) -> DataFrame:
    """Flatten the subjects. An envelope with none produces one row with a null ``subject_no``."""
    passthrough_cols = [name for name in envelopes.columns if name != "decoded"]
    subjects = F.posexplode_outer("decoded.subjects").alias("subject_no", "subject")
    subject = F.col("subject")
    text_fields = ("first_name", "last_name", "organization_subject_id", "dob")
    return envelopes.select(*passthrough_cols, subjects).select(
        *passthrough_cols,
        "subject_no",
        json_integer(subject["id"]).alias("subject_id"),
        json_integer(subject["organization_id"]).alias("organization_id"),
        *(json_text(subject[name]).alias(name) for name in text_fields),
        subject["external_records"].alias("external_records"),
    )
