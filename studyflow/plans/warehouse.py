"""Warehouse tables computed directly from the feeds, for reports that run before any load."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.identifiers import md5_pseudonym
from studyflow.plans import clinical, dictionary, forms, identity, lab, portal
from studyflow.plans.lab_rules import DEFAULT_STUDY
from studyflow.sources.feeds import Feeds


class Warehouse:
    """Builds the DataFrames that the jobs would publish from ``feeds``, without writing them."""

    def __init__(self, feeds: Feeds, study: str = DEFAULT_STUDY):
        self.feeds = feeds
        self.study = study

    @cached_property
    def forms(self) -> dict[str, dictionary.Form]:
        """The layouts of the staged forms, keyed by form name."""
        return dictionary.collect_staged_forms(self.feeds["form_dictionary"])

    def form(self, name: str) -> dictionary.Form:
        """Return a form's layout. A form missing from the data dictionary matches no export."""
        default_cols = (*dictionary.LEADING_COLUMNS, dictionary.STATUS_COLUMN)
        form_fields = self.feeds["form_dictionary"].filter(F.col("form_name") == name)
        return dictionary.collect_staged_forms(form_fields).get(
            name, dictionary.Form(None, name, default_cols)
        )

    def form_records(self) -> DataFrame:
        """Return the records of all forms in a single DataFrame."""
        return forms.form_records(self.feeds["form_exports"], self.forms.values())

    def form_table(self, name: str) -> DataFrame:
        """Return one form's records with named columns."""
        return forms.form_table(self.feeds["form_exports"], self.form(name))

    def subject_entries(self) -> DataFrame:
        """Return the subjects in each listed source's latest envelope, including their names."""
        return portal.subject_entries(
            portal.listed_envelopes(self.feeds["portal_responses"])
        )

    def staged_link(self, repeats: bool = True) -> DataFrame:
        """Return the unhashed crosswalk. With ``repeats=False``, each source is included once."""
        responses = self.feeds["portal_responses"]
        if repeats:
            return identity.accepted_links(identity.build_listed_candidates(responses))
        return identity.accepted_links(
            identity.build_link_candidates(portal.listed_envelopes(responses))
        )

    def link(self) -> DataFrame:
        """Return the pseudonymized crosswalk."""
        return identity.pseudonymize(self.staged_link())

    def distinct_link(self, *detail_cols: str) -> DataFrame:
        """Return distinct subject-to-record links, for results unaffected by duplicate links."""
        links = self.staged_link(repeats=False).withColumnRenamed(
            "ehb_id", "ehb_id_int"
        )
        distinct_links = links.select(
            "ehb_id_int", "external_id", *detail_cols
        ).distinct()
        return distinct_links.withColumn("ehb_id", md5_pseudonym(F.col("ehb_id_int")))

    def subjects(self, link: DataFrame) -> DataFrame:
        return clinical.subjects(self.form_table(clinical.DEMOGRAPHICS_FORM), link)

    def visits(self, link: DataFrame) -> DataFrame:
        return clinical.visits(self.form_table(clinical.VISIT_FORM), link)

    def medications(self, link: DataFrame) -> DataFrame:
        return clinical.build_visit_medications(
            self.form_table(clinical.VISIT_FORM), link
        )

    def groups(self) -> DataFrame:
        return lab.GROUPS.rows(self.feeds, self.study)

    def collections(self) -> DataFrame:
        return lab.VISITS.rows(self.feeds, self.study)

    def aliquots(self) -> DataFrame:
        return lab.ALIQUOTS.rows(self.feeds, self.study)
