"""Per-payment calendar, risk and behavioural features.

Every ``add_*`` function keeps one row per payment and adds columns. Grouped
figures are computed as aggregates (partial aggregation before the shuffle)
and joined back on their keys, rather than as windows over the payment rows:
a window would put all payments of a hub account, or of a hub account's day,
into one task, while an aggregate-and-join lets adaptive execution split a
skewed join key over several tasks.

Unless stated otherwise the input is the current-payments table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    cross_border, currency_mismatch, exact_sum, flag, high_risk, safe_ratio, time_part, valid_time_text,
    weekday_monday0, weekday_monday1,
)
from ledgerlens.operators.ordering import asof_match
from ledgerlens.operators.rolling import distinct_counts_in_ranges, strided_window_counts
from ledgerlens.schema import (
    AMOUNT, DATE, PAY_CCY, PAYMENT_TYPE, RECEIVER, RECEIVER_LOC, RECV_CCY, SENDER, SENDER_LOC, TIME,
    TXN_ID,
)

CALENDAR_COLUMNS = ["year", "month", "day_of_month", "day_of_week", "day_of_year",
                    "hour", "minute", "second", "is_weekend", "is_night"]
RISK_COLUMNS = ["currency_mismatch", "cross_border", "high_risk_sender", "high_risk_receiver"]
#: Per account column, the fan counts that look forward and their day windows.
FORWARD_RANGES = {RECEIVER: {"fanin_30d": (0, 30), "daily_recieve": (0, 1), "daily_receive": (0, 0)}, SENDER: {"fanout_30d": (0, 30)}}


def add_calendar_parts(df: DataFrame, weekend_days=(6, 7)) -> DataFrame:
    """Calendar parts of Date (Monday 1 to Sunday 7) and clock parts of a valid Time.

    ``is_weekend`` is 1 when the Monday-1 weekday is in ``weekend_days``
    (Saturday and Sunday by default); ``is_night`` when the hour is 22 or
    later or 5 or earlier, 0 for an unknown hour.
    """
    dow = weekday_monday1(DATE)
    hour = time_part(TIME, 0)
    return df.withColumns({
        "year": F.year(DATE), "month": F.month(DATE), "day_of_month": F.dayofmonth(DATE),
        "day_of_week": dow, "day_of_year": F.dayofyear(DATE),
        "hour": hour, "minute": time_part(TIME, 1), "second": time_part(TIME, 2),
        "is_weekend": flag(dow.isin(list(weekend_days))),
        "is_night": flag((hour >= 22) | (hour <= 5)),
    })


def add_risk_flags(df: DataFrame) -> DataFrame:
    """Rule-based 0/1 risk flags from currencies, payment type and raw bank locations."""
    return df.withColumns({
        "currency_mismatch": currency_mismatch(PAY_CCY, RECV_CCY),
        "cross_border": cross_border(PAYMENT_TYPE),
        "high_risk_sender": high_risk(SENDER_LOC),
        "high_risk_receiver": high_risk(RECEIVER_LOC),
    })


def calendar_risk_flags(payments: DataFrame) -> DataFrame:
    out = add_risk_flags(add_calendar_parts(payments))
    return out.select(TXN_ID, *CALENDAR_COLUMNS, *RISK_COLUMNS)


def parse_payment_timestamp(payments: DataFrame) -> DataFrame:
    """Date and Time combined into a ``timestamp_ntz``; null where Time is malformed.

    If not a single row has a valid time, the time text is evidently not
    usable at all and every payment is placed at midnight of its date.
    """
    t = valid_time_text(TIME)
    any_valid = payments.agg(F.max(t.isNotNull().cast("int"))).first()[0]
    if any_valid:
        event_time = F.to_timestamp_ntz(F.concat(F.col(DATE).cast("string"), F.lit(" "), t))
    else:
        event_time = F.col(DATE).cast("timestamp_ntz")
    return payments.select(TXN_ID, event_time.alias("event_time"), t.isNotNull().alias("time_valid"))


def _fan_counts(df: DataFrame, direction: str, suffix: str = "") -> tuple[DataFrame, DataFrame]:
    if direction == "forward":
        recv_ranges, send_ranges = FORWARD_RANGES[RECEIVER], FORWARD_RANGES[SENDER]
    elif direction == "trailing":
        recv_ranges = {"fanin_30d" + suffix: (-30, 0)}
        send_ranges = {"fanout_30d" + suffix: (-30, 0)}
    else:
        raise ValueError(f"unknown direction {direction!r}")
    recv = distinct_counts_in_ranges(df, RECEIVER, SENDER, DATE, recv_ranges)
    send = distinct_counts_in_ranges(df, SENDER, RECEIVER, DATE, send_ranges)
    return recv, send


def add_rolling_fan_features(df: DataFrame) -> DataFrame:
    """Forward-looking distinct-counterparty counts and their ratios.

    ``fanin_30d``: distinct senders paying this receiver on dates d to d+30;
    ``fanout_30d``: distinct receivers of this sender over the same dates;
    ``daily_recieve``: distinct senders on d and d+1; ``daily_receive``: on d.
    The ratios divide fan-in by fan-out and by same-day fan-in, 0 on a zero divisor.
    """
    recv, send = _fan_counts(df, "forward")
    out = df.join(recv, [RECEIVER, DATE], "left").join(send, [SENDER, DATE], "left")
    return out.withColumns({
        "fan_in_out_ratio": safe_ratio("fanin_30d", "fanout_30d"),
        "fanin_intensity_ratio": safe_ratio("fanin_30d", "daily_receive"),
    })


def add_trailing_fan_features(df: DataFrame) -> DataFrame:
    """Distinct counterparties over the 30 days up to and including each payment date."""
    recv, send = _fan_counts(df, "trailing", "_trailing")
    return df.join(recv, [RECEIVER, DATE], "left").join(send, [SENDER, DATE], "left")


def add_monthly_flows(df: DataFrame) -> DataFrame:
    """Receiver inflow and sender outflow in the calendar month, and inflow / outflow."""
    month = F.trunc(DATE, "month")
    keyed = df.withColumn("_month", month)
    inflow = keyed.groupBy(RECEIVER, "_month").agg(exact_sum(AMOUNT).alias("monthly_receive"))
    outflow = keyed.groupBy(SENDER, "_month").agg(exact_sum(AMOUNT).alias("monthly_send"))
    out = keyed.join(inflow, [RECEIVER, "_month"], "left").join(outflow, [SENDER, "_month"], "left")
    return out.withColumn("sent_to_received_ratio_monthly",
                          safe_ratio("monthly_receive", "monthly_send")).drop("_month")


def add_daily_pair_count(df: DataFrame) -> DataFrame:
    """Payments of the same directed sender-receiver pair on the same date."""
    pairs = df.groupBy(SENDER, RECEIVER, DATE).agg(F.count("*").alias("back_and_forth_transfers"))
    return df.join(pairs, [SENDER, RECEIVER, DATE], "left")


def add_amount_dispersion(df: DataFrame) -> DataFrame:
    """Sample standard deviation of every amount the sender paid; 0 for a single payment."""
    spread = df.groupBy(SENDER).agg(F.stddev_samp(AMOUNT).alias("_std"))
    return (df.join(spread, [SENDER], "left")
            .withColumn("amount_dispersion_std", F.coalesce(F.col("_std"), F.lit(0.0))).drop("_std"))


def add_activity_counts(df: DataFrame) -> DataFrame:
    """Payments sent and received by each side on the date and in its Monday-based week."""
    keyed = df.withColumn("_week", F.trunc(DATE, "week"))
    specs = [(SENDER, DATE, "daily_sender_transaction"), (RECEIVER, DATE, "daily_receiver_transaction"),
             (SENDER, "_week", "weekly_sender_transaction"), (RECEIVER, "_week", "weekly_receiver_transaction")]
    for account, period, name in specs:
        counts = keyed.groupBy(account, period).agg(F.count("*").alias(name))
        keyed = keyed.join(counts, [account, period], "left")
    return keyed.drop("_week")


def add_next_outflow(df: DataFrame) -> DataFrame:
    """The receiver's next onward payment: earliest date at or after this one, then smallest txn_id.

    An as-of match of the receiver's payment dates against the first payment
    of each (sender, date); a self-payment matches itself.
    """
    first_of_day = (df.groupBy(F.col(SENDER).alias("_acct"), F.col(DATE).alias("_day"))
                    .agg(F.min(F.struct(F.col(TXN_ID).alias("next_txn_id"),
                                        F.col(AMOUNT).alias("next_amount"))).alias("_first")))
    right = first_of_day.select("_acct", "_day", F.struct(
        F.col("_day").alias("next_date"), "_first.next_txn_id", "_first.next_amount").alias("_next"))
    queries = df.select(F.col(RECEIVER).alias("_acct"), F.col(DATE).alias("_day"))
    matched = asof_match(queries, right, ["_acct"], "_day", "_next", "forward")
    out = df.join(matched, (df[RECEIVER] == matched["_acct"]) & (df[DATE] == matched["_day"]), "left")
    return out.select(*df.columns, "_next.next_txn_id", "_next.next_date", "_next.next_amount",
                      F.datediff("_next.next_date", DATE).alias("days_to_next"))


def add_strided_fan_in(df: DataFrame, period: int = 30, stride: int = 7, origin=None,
                       account: str = RECEIVER, counterparty: str = SENDER,
                       name: str | None = None) -> DataFrame:
    """Distinct counterparties in windows of ``period`` days starting every ``stride`` days.

    Windows start at ``origin`` (default: the first payment date) plus
    multiples of ``stride``. Each payment takes the count of its account's
    first window starting on or after its date (an as-of match forward), null
    if there is none; with ``stride=1`` this is the plain forward count.
    """
    name = name or f"{'fanin' if account == RECEIVER else 'fanout'}_{period}d_every_{stride}d"
    if origin is None:
        origin = df.agg(F.min(DATE)).first()[0]
    windows = strided_window_counts(df, account, counterparty, DATE, period, stride, origin)
    right = windows.select(F.col(account).alias("_acct"), F.col("window_start").alias("_day"),
                           F.struct(F.col("window_start").alias("matched_window_start"),
                                    F.col("n_counterparties").alias(name)).alias("_w"))
    queries = df.select(F.col(account).alias("_acct"), F.col(DATE).alias("_day"))
    matched = asof_match(queries, right, ["_acct"], "_day", "_w", "forward")
    out = df.join(matched, (df[account] == matched["_acct"]) & (df[DATE] == matched["_day"]), "left")
    return out.select(*df.columns, "_w.matched_window_start", f"_w.{name}")


def _account_days(df: DataFrame, account: str, counterparty: str, side: str, flow: str) -> DataFrame:
    """Per (account, date): forward fan counts, and the account's daily, weekly and monthly figures.

    Weeks and months are summed over the account's days, at most one row per
    calendar day, so the payments are shuffled for the fan counts only.
    """
    days = distinct_counts_in_ranges(df, account, counterparty, DATE, FORWARD_RANGES[account],
                                     {"_payments": F.lit(1), "_amount": F.col(AMOUNT).cast("decimal(38,10)")})
    in_same = lambda period: Window.partitionBy(account, F.trunc(DATE, period))
    return days.select(
        account, DATE, *FORWARD_RANGES[account], F.col("_payments").alias(f"daily_{side}_transaction"),
        F.sum("_payments").over(in_same("week")).alias(f"weekly_{side}_transaction"),
        F.sum("_amount").over(in_same("month")).cast("double").alias(flow))


def receiver_day_features(df: DataFrame) -> DataFrame:
    """Per (receiver, date): forward fan-in counts and the receiver's daily, weekly and monthly figures."""
    return _account_days(df, RECEIVER, SENDER, "receiver", "monthly_receive")


def sender_day_features(df: DataFrame, month_counts: DataFrame | None = None) -> DataFrame:
    """Per (sender, date): forward fan-out, the sender's daily, weekly and monthly figures and dispersion.

    ``month_counts`` optionally adds per (``_month``, sender) columns, such as
    monthly cycle counts; a sender's months are joined as one map.
    """
    days = _account_days(df, SENDER, RECEIVER, "sender", "monthly_send")
    spread = df.groupBy(SENDER).agg(F.coalesce(F.stddev_samp(AMOUNT), F.lit(0.0)).alias("amount_dispersion_std"))
    days = days.join(spread, SENDER)
    if month_counts is None:
        return days
    added = [c for c in month_counts.columns if c not in ("_month", SENDER)]
    months = month_counts.groupBy(SENDER).agg(
        F.map_from_entries(F.collect_list(F.struct("_month", F.struct(*added)))).alias("_months"))
    own = F.try_element_at("_months", F.trunc(DATE, "month"))
    return days.join(months, SENDER, "left").select(*days.columns, *[own[c].alias(c) for c in added])


WINDOW_KINDS = ("rolling", "monthly", "pair")


def window_features(df: DataFrame, specs: list[dict]) -> DataFrame:
    """Apply named window-feature specs in order; an unknown kind raises ``ValueError``.

    Kinds and their keys:

    * ``rolling``: ``name``, ``account`` (column counted for), ``counterparty``,
      ``period`` days (default 30), ``stride`` days (default 1: a window per
      day, matched exactly; larger strides match the first window starting
      on or after the payment date), ``direction`` ``forward`` or, with stride 1, ``trailing``.
    * ``monthly``: calendar-month inflow and outflow (``add_monthly_flows``).
    * ``pair``: payments of the directed pair on the day (``add_daily_pair_count``).
    """
    for spec in specs:
        kind = spec.get("kind")
        if kind not in WINDOW_KINDS:
            raise ValueError(f"unknown window feature kind {kind!r}; expected one of {WINDOW_KINDS}")
        if kind == "monthly":
            df = add_monthly_flows(df)
        elif kind == "pair":
            df = add_daily_pair_count(df)
        else:
            account, other = spec.get("account", RECEIVER), spec.get("counterparty", SENDER)
            period, stride = int(spec.get("period", 30)), int(spec.get("stride", 1))
            name = spec["name"]
            if stride == 1:
                lo, hi = (0, period) if spec.get("direction", "forward") == "forward" else (-period, 0)
                counts = distinct_counts_in_ranges(df, account, other, DATE, {name: (lo, hi)})
                df = df.join(counts, [account, DATE], "left")
            elif spec.get("direction", "forward") != "forward":
                raise ValueError(f"window feature {name!r}: windows with a stride above 1 only look forward")
            else:
                df = add_strided_fan_in(df, period, stride, None, account, other, name).drop("matched_window_start")
    return df
