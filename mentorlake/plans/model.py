"""Lazy raw and modelled tables computed straight from the input folder.

Analyses that do not need stored tables use these plans directly, so Spark sees one plan
from the Parquet scan to the result and can prune columns and push filters all the way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mentorlake.operators.ingest import clean_events, clean_users, load_mentors
from mentorlake.operators.models import booking_facts, dim_mentors, dim_users
from mentorlake.operators.sessions import build_sessions
from mentorlake.sources.tables import InputTables


@dataclass
class Model:
    spark: SparkSession
    folder: str

    @cached_property
    def inputs(self) -> InputTables:
        return InputTables(self.spark, self.folder)

    @cached_property
    def users_input(self) -> DataFrame:
        return self.inputs.user_export()

    @cached_property
    def raw_users(self) -> DataFrame:
        return clean_users(self.inputs.user_export())

    @cached_property
    def raw_events(self) -> DataFrame:
        return clean_events(self.inputs.booking_events())

    @cached_property
    def raw_mentors(self) -> DataFrame:
        return load_mentors(self.inputs.mentor_tiers())

    @cached_property
    def dim_users(self) -> DataFrame:
        return dim_users(self.raw_users)

    @cached_property
    def dim_mentors(self) -> DataFrame:
        return dim_mentors(self.raw_mentors)

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return build_sessions(self.raw_events)

    @cached_property
    def sessions_first_end_only(self) -> DataFrame:
        return build_sessions(self.raw_events, first_end_only=True)

    @cached_property
    def fct_booking_events(self) -> DataFrame:
        return booking_facts(self.raw_events)
