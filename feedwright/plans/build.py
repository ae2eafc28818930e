"""One pipeline run as a graph of lazily built DataFrames.

Each table of the pipeline is a node computed on first use from its upstream nodes. A run
that writes tables replaces a node with its stored version (`pin`), so downstream tables
read the stored data instead of recomputing the lineage.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.plans import marts, members, redemptions
from feedwright.session import RunContext, checkpoint
from feedwright.sources.feeds import FeedTables
from feedwright.sources.landing import (
    MEMBER_LANDING_COLUMNS,
    REDEMPTION_LANDING_COLUMNS,
    land_member_lines,
    landed_redemptions,
    parsed_redemption_lines,
    rejected_redemption_lines,
)
from feedwright.operators.skew import DEFAULT_MIN_SHARE


def node(fn: Callable[["LoyaltyBuild"], DataFrame]):
    name = fn.__name__

    def get(self: "LoyaltyBuild") -> DataFrame:
        if name not in self._nodes:
            self._nodes[name] = fn(self)
        return self._nodes[name]

    get.__doc__ = fn.__doc__
    return property(get)


class LoyaltyBuild:
    def __init__(
        self,
        inputs: FeedTables,
        ctx: RunContext,
        home_partner: str = marts.HOME_PARTNER,
        hot_key_share: float | None = DEFAULT_MIN_SHARE,
        materialize: bool = True,
    ):
        self.inputs = inputs
        self.materialize = materialize
        self.ctx = ctx
        self.home_partner = home_partner
        self.hot_key_share = hot_key_share
        self._nodes: dict[str, DataFrame] = {}

    def _reused(self, df: DataFrame) -> DataFrame:
        """Checkpoint a node that several downstream tables read, so its lineage runs once."""
        return checkpoint(df) if self.materialize else df

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Use `df` (typically the stored table) for node `name` from now on."""
        self._nodes[name] = df
        return df

    # Landing ---------------------------------------------------------------------------
    @node
    def member_landing(self) -> DataFrame:
        return land_member_lines(self.inputs.member_lines, self.inputs.feed_files).select(
            *MEMBER_LANDING_COLUMNS
        )

    @node
    def redemption_documents(self) -> DataFrame:
        """Listed redemption lines that are JSON objects, parsed once, with lineage."""
        return parsed_redemption_lines(self.inputs.redemption_lines, self.inputs.feed_files)

    @node
    def redemption_landing(self) -> DataFrame:
        return landed_redemptions(self.redemption_documents).select(*REDEMPTION_LANDING_COLUMNS)

    @node
    def rejected_lines(self) -> DataFrame:
        files = self.inputs.feed_files.select("file_path")
        listed = self.inputs.redemption_lines.join(files, "file_path", "left_semi")
        return rejected_redemption_lines(listed)

    # Members ---------------------------------------------------------------------------
    @node
    def member_typed(self) -> DataFrame:
        return members.type_members(self.member_landing, self.inputs.country_aliases, self.ctx.as_of)

    @node
    def member_routed(self) -> DataFrame:
        return members.route_members(self.member_typed, self.ctx.as_of)

    @node
    def stg_members(self) -> DataFrame:
        return self._reused(members.stg_members(self.member_routed))

    @node
    def quarantine_members(self) -> DataFrame:
        return members.quarantine_members(self.member_routed, self.ctx.run_ts)

    @node
    def unrouted_members(self) -> DataFrame:
        return members.unrouted_members(self.member_routed, self.ctx.as_of)

    @node
    def country_member_tables(self) -> DataFrame:
        return members.country_member_tables(self.stg_members, self.ctx.run_ts)

    # Redemptions -----------------------------------------------------------------------
    @node
    def flattened(self) -> DataFrame:
        return redemptions.flatten_documents(self.redemption_documents)

    @node
    def stored_feed(self) -> DataFrame:
        return redemptions.stored_feed(self.inputs.redemption_txn_state)

    @node
    def raw_redemption_feed(self) -> DataFrame:
        return redemptions.merge_feed(self.stored_feed, self.flattened).select(*redemptions.FEED_COLUMNS)

    @node
    def redemption_routed(self) -> DataFrame:
        return self._reused(
            redemptions.route_redemptions(redemptions.type_redemptions(self.raw_redemption_feed))
        )

    @node
    def redemptions_with_members(self) -> DataFrame:
        return self._reused(redemptions.attach_members(self.redemption_routed, self.stg_members, self.hot_key_share))

    @node
    def stg_redemptions_with_members(self) -> DataFrame:
        return redemptions.stg_redemptions(self.redemptions_with_members)

    @node
    def stg_redemptions(self) -> DataFrame:
        return self.stg_redemptions_with_members.select(*redemptions.STG_REDEMPTION_COLUMNS)

    @node
    def quarantine_redemptions(self) -> DataFrame:
        return redemptions.quarantine_redemptions(self.redemption_routed, self.ctx.run_ts)

    @node
    def orphan_redemptions(self) -> DataFrame:
        return redemptions.orphan_redemptions(
            self.redemptions_with_members, self.quarantine_members, self.ctx.run_ts
        )

    @node
    def unrouted_redemptions(self) -> DataFrame:
        return redemptions.unrouted_redemptions(self.redemption_routed)

    # Marts -----------------------------------------------------------------------------
    @node
    def fct_member_redemptions(self) -> DataFrame:
        return marts.fct_member_redemptions(
            self.stg_redemptions_with_members, self.ctx.run_ts, self.home_partner
        )

    @node
    def agg_country_redemption_summary(self) -> DataFrame:
        return marts.agg_country_redemption_summary(self.fct_member_redemptions, self.ctx.run_ts)

    def country_table(self, table: str) -> DataFrame:
        return self.country_member_tables.where(F.col("mart_table") == table).drop("mart_table")
