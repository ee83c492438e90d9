"""Main entry point: the five views and the offer functions for a dataset."""

from collections.abc import Mapping
from dataclasses import astuple
from functools import cached_property

from pyspark.sql import DataFrame

from tillscope.functions.exact import Number
from tillscope.functions.times import TimeLike
from tillscope.operators import (
    cross_sell,
    customers,
    facts,
    groups,
    offers,
    rewards,
    targets,
)
from tillscope.operators.cross_sell import GroupLimits
from tillscope.operators.facts import RecentMoney
from tillscope.operators.offers import CheckCampaign, VisitCampaign
from tillscope.operators.rewards import RewardLimits
from tillscope.plans.lineage import COMPACT_CODEC, materialize
from tillscope.plans.split import Split
from tillscope.sources.dataset import Dataset

VIEWS = (
    "sales_lines",
    "purchase_history",
    "periods_view",
    "customers_view",
    "groups_view",
)
FUNCTIONS = (
    "group_margin",
    "reward",
    "check_target_by_period",
    "check_target_by_quantity",
    "check_offers",
    "visit_offers",
    "cross_sell_offers",
)


class Analytics:
    """Compute scores and offers for a dataset.

    Each result is computed from the eight tables. To compute several results, call ``stored``
    first so the receipt lines are joined only once. Share parameters are percentages. Timestamps
    may be ``datetime`` values or strings, day first (``16.08.2022 9:00:00``) or year first.
    """

    def __init__(
        self,
        data: Dataset,
        purchases: DataFrame | Split | None = None,
        pairs: DataFrame | None = None,
        *,
        recent: Mapping[RecentMoney, Split] | None = None,
        scored_pairs: DataFrame | None = None,
    ):
        """All arguments except ``data`` are materialized results, reused to avoid recomputation."""
        self.data = data
        self.as_of = data.analysis_time
        self._stored_purchases = purchases
        self._stored_pairs = pairs
        self._stored_recent = recent or {}
        self._stored_scored_pairs = scored_pairs

    def _with(self, **overrides: object) -> "Analytics":
        materialized = {
            "purchases": self._stored_purchases,
            "pairs": self._stored_pairs,
            "recent": self._stored_recent,
            "scored_pairs": self._stored_scored_pairs,
        }
        return Analytics(self.data, **materialized | overrides)

    def stored(
        self, money: bool | RecentMoney = True, pairs: bool = False
    ) -> "Analytics":
        """Return an instance with purchases, and optionally pairs, materialized to shared storage.

        Purchases stay partitioned by customer, so downstream steps avoid another shuffle.
        Offers and segments need no cost or revenue; ``money=False`` omits those sums. Passing a
        ``RecentMoney`` also omits them, but keeps the sums it specifies available to
        ``recent_purchases`` and ``group_margin``.
        """
        if self._stored_purchases is None:
            return self._with_stored_purchases(money).stored(money, pairs)
        if pairs and self._stored_pairs is None:
            return self._with(pairs=materialize(self.pairs, COMPACT_CODEC))
        return self

    def _with_stored_purchases(self, money: bool | RecentMoney) -> "Analytics":
        if isinstance(money, RecentMoney):
            recent = self.recent_purchases(money).stored("transaction_id")
            return Analytics(
                self.data, facts.select_sums(recent), recent={money: recent}
            )
        purchases = (
            self.customer_purchases
            if money
            else facts.select_sums(self.customer_purchases)
        )
        return Analytics(self.data, purchases.stored("transaction_id"))

    def with_stored_scores(self) -> "Analytics":
        """Return an instance with offer-eligible pairs materialized for reuse across offers."""
        if self._stored_pairs is not None or self._stored_scored_pairs is not None:
            return self
        scored = groups.scored_pairs(self.pairs, self.as_of)
        return self._with(scored_pairs=materialize(scored, COMPACT_CODEC))

    def _stored_with(self, money: RecentMoney) -> Split | None:
        return next(
            (
                split
                for spec, split in self._stored_recent.items()
                if spec.covers(money)
            ),
            None,
        )

    def recent_purchases(self, money: RecentMoney) -> Split:
        """Return all purchases partitioned by customer.

        Sums may be null outside the lookback window of ``money``.
        """
        purchases = self._stored_with(money)
        if purchases is None:
            lines = facts.customer_lines(self._whole_tables, money_days=money.days)
            purchases = lines.each(facts.purchases)
        return facts.select_sums(purchases, *money.sums)

    @cached_property
    def _whole_tables(self) -> Dataset:
        # Force a sort-merge join: Spark overestimates the size of the joined receipts and would
        # otherwise broadcast the lines.
        return self.data.replace(checks=self.data["checks"].hint("merge"))

    @cached_property
    def lines(self) -> DataFrame:
        """One row per receipt line, weighted by the number of sales lines it produces."""
        return facts.merged_lines(self._whole_tables)

    @cached_property
    def customer_lines(self) -> Split:
        """Receipt lines partitioned by customer, for multi-step per-customer computations."""
        return facts.customer_lines(self._whole_tables)

    @cached_property
    def _period_lines(self) -> DataFrame:
        """Lines for date-range queries, whose receipts may be small enough to broadcast."""
        return facts.merged_lines(self.data)

    @cached_property
    def _for_offers(self) -> "Analytics":
        return self.stored(money=False)

    @cached_property
    def purchases(self) -> DataFrame:
        """One row per receipt and product group."""
        if self._stored_purchases is None:
            return facts.purchases(self.lines)
        if isinstance(self._stored_purchases, Split):
            return self._stored_purchases.union()
        return self._stored_purchases

    @cached_property
    def customer_purchases(self) -> Split:
        """Purchases partitioned by customer."""
        if self._stored_purchases is None:
            return self.customer_lines.each(facts.purchases)
        if isinstance(self._stored_purchases, Split):
            return self._stored_purchases
        return facts.partition_by_customer(self._stored_purchases)

    @cached_property
    def sales(self) -> DataFrame:
        """The cheapest DataFrame to compute that has the receipt columns and a line count."""
        return self.lines if self._stored_purchases is None else self.purchases

    @cached_property
    def pairs(self) -> DataFrame:
        """Statistics per customer and product group."""
        if self._stored_pairs is not None:
            return self._stored_pairs
        has_money_sums = set(facts.MONEY_SUMS) <= set(
            self.customer_purchases.ordinary.columns
        )
        sums = groups.money_sums(self.as_of) if has_money_sums else {}
        return groups.pair_statistics(self.customer_purchases, **sums)

    @property
    def _offer_pairs(self) -> DataFrame:
        return (
            self.pairs
            if self._stored_scored_pairs is None
            else self._stored_scored_pairs
        )

    @cached_property
    def pair_totals(self) -> DataFrame:
        """Order-independent aggregates per customer and product group."""
        if self._stored_pairs is None:
            return facts.pair_totals(self.purchases)
        return self._stored_pairs

    @cached_property
    def customer_totals(self) -> DataFrame:
        """Totals per customer."""
        return customers.customer_totals(self.sales, self.as_of)

    def sales_lines(self) -> DataFrame:
        """Return each receipt line with its customer, product group, prices and analysis time."""
        return facts.sales_lines(self._whole_tables)

    def purchase_history(self) -> DataFrame:
        """Return cost, list value and amount paid per receipt and product group."""
        return facts.purchase_history(self.purchases)

    def periods_view(self) -> DataFrame:
        """Return first and last purchase, frequency and minimum discount per customer and group."""
        return facts.periods(self.pair_totals)

    def customers_view(self) -> DataFrame:
        """Return average check, frequency, churn, segment and primary store per customer."""
        return customers.customers_view(self.customer_totals, self.as_of)

    def groups_view(self) -> DataFrame:
        """Return affinity, churn, stability, margin and discount usage per customer and group."""
        return groups.groups_view(self.pairs, self.as_of)

    def register(self, name: str) -> DataFrame:
        """Register one of the five views as a temp view of the same name and return it."""
        if name not in VIEWS:
            raise ValueError(
                f"unknown view {name!r}; expected one of {', '.join(VIEWS)}"
            )
        view = getattr(self, name)()
        view.createOrReplaceTempView(name)
        return view

    def register_all(self) -> None:
        """Register the eight tables and the five views as temp views."""
        self.data.register()
        for name in VIEWS:
            self.register(name)

    def register_call(
        self, name: str, function: str, /, *args: object, **kwargs: object
    ) -> None:
        """Call one of the ``FUNCTIONS`` and register its result as the temp view ``name``.

        Calls with different arguments can be registered under different names.
        """
        self.call(function, *args, **kwargs).createOrReplaceTempView(name)

    def call(self, function: str, /, *args: object, **kwargs: object) -> DataFrame:
        """Call one of the ``FUNCTIONS`` by name and return its result."""
        if function not in FUNCTIONS:
            raise ValueError(
                f"unknown function {function!r}; expected one of {', '.join(FUNCTIONS)}"
            )
        return getattr(self, function)(*args, **kwargs)

    def group_margin(
        self, method: str = "period", count: int | None = None
    ) -> DataFrame:
        """Compute the margin per customer and group as of the analysis time.

        Method ``period`` covers the last ``count`` days and ``quantity`` the latest ``count``
        purchases across the retail chain. ``count=None`` means no limit. Any other method returns
        an empty DataFrame.
        """
        if method == "quantity":
            return groups.group_margin_by_quantity(self.lines, self.as_of, count)
        stored = (
            None
            if count is None
            else self._stored_with(RecentMoney(facts.MARGIN_SUMS, count))
        )
        if stored is not None:
            margins = groups.purchase_margin_by_period(stored, self.as_of, count)
        else:
            lines = self.lines if count is None else self._period_lines
            margins = groups.group_margin_by_period(lines, self.as_of, count)
        return margins if method == "period" else margins.limit(0)

    def reward_candidates(
        self, max_churn: Number, max_discount_share: Number, margin_share: Number
    ) -> DataFrame:
        """Return every product group in which a customer is eligible for a reward."""
        limits = RewardLimits(max_churn, max_discount_share, margin_share)
        return rewards.reward_candidates(
            self._offer_pairs, self.data["groups_sku"], self.as_of, limits
        )

    def reward(
        self, max_churn: Number, max_discount_share: Number, margin_share: Number
    ) -> DataFrame:
        """Return each customer's highest-affinity group whose margin covers the discount."""
        limits = RewardLimits(max_churn, max_discount_share, margin_share)
        return rewards.select_rewards(
            self._offer_pairs, self.data["groups_sku"], self.as_of, limits
        )

    def check_target_by_period(
        self, start: TimeLike, end: TimeLike, coefficient: Number
    ) -> DataFrame:
        """Compute each customer's target check from their lines in a period.

        The period bounds are used as given, without adjustment.
        """
        sales = self._period_lines if self._stored_purchases is None else self.sales
        totals = targets.check_totals_by_period(sales, start, end)
        return totals.select("customer_id", targets.required_check(coefficient))

    def check_target_by_quantity(self, count: int, coefficient: Number) -> DataFrame:
        """Compute each customer's target check from their latest ``count - 1`` lines."""
        totals = targets.check_totals_by_quantity(self.sales, count)
        return totals.select("customer_id", targets.required_check(coefficient))

    def check_offers(
        self,
        method: int = offers.BY_PERIOD,
        start: TimeLike = None,
        end: TimeLike = None,
        count: int | None = None,
        coefficient: Number = 1,
        max_churn: Number = 1,
        max_discount_share: Number = 100,
        margin_share: Number = 100,
    ) -> DataFrame:
        """Build offers to increase the average check; see ``CheckCampaign`` for the parameters."""
        campaign = CheckCampaign(
            method,
            start,
            end,
            count,
            coefficient,
            max_churn,
            max_discount_share,
            margin_share,
        )
        return self.check_offer_details(campaign).select(offers.CHECK_OFFER_COLUMNS)

    def check_offer_details(self, campaign: CheckCampaign) -> DataFrame:
        """Build check offers with the ``check_total`` and ``line_count`` used for each target."""
        sales = self._for_offers._stored_purchases
        pairs = self._for_offers._offer_pairs
        return offers.check_offers(
            sales, pairs, self.data["groups_sku"], self.as_of, campaign
        )

    def check_offers_for(self, campaigns: Mapping[str, CheckCampaign]) -> DataFrame:
        """Build check offers for multiple campaigns, tagged with the campaign name."""
        sales = self._for_offers._stored_purchases
        pairs = self._for_offers._offer_pairs
        return offers.check_offers_for_campaigns(
            sales, pairs, self.data["groups_sku"], self.as_of, campaigns
        )

    def visit_offers(
        self,
        start: TimeLike,
        end: TimeLike,
        added_visits: int,
        max_churn: Number,
        max_discount_share: Number,
        margin_share: Number,
    ) -> DataFrame:
        """Build offers for ``added_visits`` more purchases than usual from ``start`` to ``end``."""
        campaign = VisitCampaign(
            start, end, added_visits, max_churn, max_discount_share, margin_share
        )
        return offers.visit_offers(
            self._offer_pairs, self.data["groups_sku"], self.as_of, campaign
        )

    def cross_sell_groups(
        self, group_count: int, max_churn: Number, max_stability: Number
    ) -> DataFrame:
        """Return each customer's cross-sell groups within the churn and stability limits."""
        limits = GroupLimits(group_count, max_churn, max_stability)
        return cross_sell.cross_sell_groups(self._offer_pairs, self.as_of, limits)

    def cross_sell_offers(
        self,
        group_count: int,
        max_churn: Number,
        max_stability: Number,
        max_sku_share: Number,
        margin_share: Number,
    ) -> DataFrame:
        """Select one product and a discount for each customer with an eligible group."""
        return cross_sell.cross_sell_offers(
            self.cross_sell_groups(group_count, max_churn, max_stability),
            self.data["sku"],
            self.data["stores"],
            max_sku_share,
            margin_share,
        )

    def all_offers(self, campaigns: offers.Campaigns) -> DataFrame:
        """Return the union of all three offer types, scanning the receipt lines only once."""
        analytics = self._for_offers.with_stored_scores()
        return offers.all_offers(
            analytics.check_offers(*astuple(campaigns.check)),
            analytics.visit_offers(*astuple(campaigns.visit)),
            analytics.cross_sell_offers(*astuple(campaigns.cross_sell)),
        )
