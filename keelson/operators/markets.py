"""Market catalogue and order books, from landed event documents and book messages.

Catalogue documents are nested (events hold markets, which hold JSON lists inside strings); everything is
unpacked with higher-order array functions inside one projection, so no document is exploded more than
needed and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.json import as_double

UPDOWN_SLUG = r"^([a-z0-9]+)-updown-(5m|15m)-(\d+)$"
WINNER_FEE_POINTS = 2.0


def latest_fetch(docs: DataFrame, key: str) -> DataFrame:
    """The latest fetch (by ``fetched_ts``, then ``fetch_id``) of each ``key``, as one partial aggregate."""
    cols = [c for c in docs.columns if c != key]
    agg = docs.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct("fetched_ts", "fetch_id")).alias("_d")
    )
    return agg.select(key, *[F.col(f"_d.{c}").alias(c) for c in cols])


def json_strings(col: Column) -> Column:
    return F.from_json(col, "array<string>")


def json_numbers(col: Column) -> Column:
    """A JSON list as doubles; quoted numbers count, anything unparseable is NULL."""
    return F.transform(json_strings(col), lambda x: as_double(x))


def parse_ts(col: Column) -> Column:
    return F.try_to_timestamp(col)


def catalog(docs: DataFrame) -> DataFrame:
    """One row per up/down slug: asset, interval, start and end times, UP and DOWN tokens."""
    d = latest_fetch(docs, "slug").filter(F.col("slug").rlike(UPDOWN_SLUG))
    m = F.try_element_at(F.col("markets"), F.lit(1))
    outcomes = F.transform(json_strings(m["outcomes"]), lambda x: F.lower(F.trim(x)))
    tokens = json_strings(m["clobTokenIds"])
    up_pos = F.array_position(outcomes, "up")
    down_pos = F.array_position(outcomes, "down")
    up_pos = F.when(up_pos > 0, up_pos).otherwise(F.lit(1))
    down_pos = F.when(down_pos > 0, down_pos).otherwise(F.lit(2))
    interval = F.when(F.regexp_extract("slug", UPDOWN_SLUG, 2) == "15m", F.lit(900)).otherwise(F.lit(300))
    start = F.timestamp_seconds(F.regexp_extract("slug", UPDOWN_SLUG, 3).cast("bigint"))
    out = d.select(
        "slug",
        F.regexp_extract("slug", UPDOWN_SLUG, 1).alias("asset"),
        interval.alias("interval_secs"),
        start.alias("start_ts"),
        F.coalesce(
            parse_ts(m["endDate"]), parse_ts(F.col("endDate")), start + F.make_interval(secs=interval)
        ).alias("end_ts"),
        F.try_element_at(tokens, up_pos.cast("int")).alias("up_token"),
        F.try_element_at(tokens, down_pos.cast("int")).alias("down_token"),
    )
    return out.filter(
        F.col("up_token").isNotNull() & (F.col("up_token") != "")
        & F.col("down_token").isNotNull() & (F.col("down_token") != "")
    )


def active(catalog_df: DataFrame, as_of=None, min_left_secs: float = 10.0) -> DataFrame:
    """State of each market at ``as_of`` and the current market per asset and interval."""
    if as_of is None:
        ref = catalog_df.agg((F.min("start_ts") + F.expr("INTERVAL 600 SECONDS")).alias("_as_of"))
    else:
        ref = catalog_df.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    c = catalog_df.crossJoin(F.broadcast(ref))
    state = (
        F.when(F.col("_as_of") < F.col("start_ts"), "upcoming")
        .when(F.col("_as_of") >= F.col("end_ts"), "closed")
        .otherwise("active")
    )
    left = F.unix_micros("end_ts") - F.unix_micros("_as_of")
    eligible = (left > min_left_secs * 1_000_000) & (F.col("start_ts") <= F.col("_as_of"))
    pick = c.filter(eligible).groupBy("asset", "interval_secs").agg(
        F.min(F.struct("end_ts", "slug")).alias("_p")
    ).select(F.col("_p.slug").alias("slug"), F.lit(True).alias("_cur"))
    return c.join(pick, "slug", "left").select(
        "slug", "asset", "interval_secs", state.alias("state"), F.coalesce("_cur", F.lit(False)).alias("is_current")
    )


def resolutions(docs: DataFrame) -> DataFrame:
    """Winner per slug from its latest fetch: the first closed market with two parseable prices decides."""
    d = latest_fetch(docs, "slug")
    priced = F.transform(
        F.col("markets"), lambda m: F.struct(m["closed"].alias("closed"), json_numbers(m["outcomePrices"]).alias("p"))
    )
    decided = F.filter(
        priced,
        lambda m: F.coalesce(m["closed"], F.lit(False))
        & (F.size(m["p"]) >= 2)
        & F.try_element_at(m["p"], F.lit(1)).isNotNull()
        & F.try_element_at(m["p"], F.lit(2)).isNotNull(),
    )
    first = F.try_element_at(decided, F.lit(1))["p"]
    winner = F.when(F.try_element_at(first, F.lit(1)) > 0.5, "UP").when(F.try_element_at(first, F.lit(2)) > 0.5, "DOWN")
    return d.select("slug", winner.alias("winner"))


def _exploded_markets(docs: DataFrame) -> DataFrame:
    d = latest_fetch(docs, "id")
    return d.select(
        F.col("id").alias("event_id"), "title", "slug", "negRisk", F.col("fetched_ts"),
        F.posexplode("markets").alias("pos", "m"),
    )


def _as_of(docs: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return docs.agg(F.max("fetched_ts").alias("_as_of"))
    return docs.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))


def secs_to_expiry(end: Column, as_of: Column) -> Column:
    secs = F.floor((F.unix_micros(end) - F.unix_micros(as_of)) / 1_000_000)
    return F.when(end.isNull(), F.lit(-1)).otherwise(F.greatest(F.lit(0), secs)).cast("bigint")


def binary_arbitrage(docs: DataFrame, as_of=None, fee_points: float = WINNER_FEE_POINTS) -> DataFrame:
    """Buy-both pricing of every two-outcome market in each event's latest document."""
    m = _exploded_markets(docs).crossJoin(F.broadcast(_as_of(docs, as_of)))
    m = m.withColumns({
        "_p": json_numbers(F.col("m.outcomePrices")),
    }).withColumns({
        "_p1": F.try_element_at("_p", F.lit(1)),
        "_p2": F.try_element_at("_p", F.lit(2)),
    }).filter((F.size("_p") == 2) & F.col("_p1").isNotNull() & F.col("_p2").isNotNull())
    cost = F.col("_p1") + F.col("_p2")
    out = m.select(
        "event_id",
        F.col("m.id").alias("market_id"),
        cost.alias("cost"),
        secs_to_expiry(parse_ts(F.col("m.endDate")), F.col("_as_of")).alias("secs_to_expiry"),
    )
    out = out.withColumn("gap", 100 * (1 - F.col("cost"))).withColumn("net", F.col("gap") - fee_points)
    out = out.withColumn("roi", F.try_divide("net", "cost")).withColumn("tradeable", F.col("net") > 0)
    return out.select("event_id", "market_id", "cost", "gap", "net", "roi", "tradeable", "secs_to_expiry")


def multi_outcome_arbitrage(docs: DataFrame, fee_points: float = WINNER_FEE_POINTS) -> DataFrame:
    """Sum of YES prices over an event's priced markets; below 1 is an arbitrage. No shuffle per market:
    each event's markets are folded inside its own row."""
    d = latest_fetch(docs, "id").filter(F.col("negRisk"))
    legs = F.filter(
        F.transform(
            "markets",
            lambda m: F.struct(
                F.try_element_at(json_numbers(m["outcomePrices"]), F.lit(1)).alias("yes"),
                m["liquidityNum"].alias("liq"),
                as_double(m["volume"]).alias("vol"),
            ),
        ),
        lambda x: x["yes"].isNotNull(),
    )
    e = d.select(
        F.col("id").alias("event_id"), "title", "slug", legs.alias("_legs"),
        F.try_element_at("markets", F.lit(1))["endDate"].alias("first_end"),
    ).filter(F.size("_legs") >= 2)
    yes_sum = F.aggregate("_legs", F.lit(0.0), lambda acc, x: acc + x["yes"])
    liqs = F.filter(F.transform("_legs", lambda x: x["liq"]), lambda v: v > 0)
    vol = F.aggregate("_legs", F.lit(0.0), lambda acc, x: acc + F.coalesce(x["vol"], F.lit(0.0)))
    out = e.select(
        "event_id", "title", "slug",
        F.size("_legs").cast("int").alias("legs"),
        yes_sum.alias("yes_sum"),
        F.array_min(liqs).alias("min_liquidity"),
        vol.alias("total_volume"),
        "first_end",
    ).filter(F.col("yes_sum") < 1)
    out = out.withColumn("gap", 100 * (1 - F.col("yes_sum"))).withColumn("net", F.col("gap") - fee_points)
    return out.withColumn("roi", F.try_divide("net", "yes_sum"))


MULTI_COLUMNS = ["event_id", "legs", "yes_sum", "gap", "net", "roi", "min_liquidity", "total_volume", "first_end"]

# Title keywords per opportunity category, tested in this order; a keyword matches as a substring of the
# lower-cased title and the first matching category wins, otherwise "other".
CATEGORY_KEYWORDS = [
    ("crypto", ["btc", "bitcoin", "ethereum", "eth", "crypto", "solana", "sol ", "defi", "token", "coin", "updown",
                "up-down", "15m"]),
    ("politics", ["election", "president", "senate", "congress", "governor", "political", "vote", "democrat",
                  "republican", "trump", "biden", "party"]),
    ("sports", ["nba", "nfl", "mlb", "nhl", "soccer", "football", "basketball", "baseball", "hockey", "ufc", "boxing",
                "tennis", "golf", "race", "champion", "league", "match", "super bowl"]),
    ("finance", ["stock", "s&p", "nasdaq", "fed ", "interest rate", "gdp", "inflation", "recession", "market cap",
                 "earnings"]),
    ("entertainment", ["oscar", "emmy", "grammy", "movie", "film", "album", "song", "celebrity", "award"]),
    ("world", ["war", "conflict", "treaty", "sanction", "un ", "nato", "summit", "diplomacy", "country"]),
    ("tech", ["ai ", "artificial intelligence", "openai", "google", "apple", "microsoft", "spacex", "launch"]),
    ("weather", ["hurricane", "earthquake", "weather", "temperature", "climate"]),
]
# Keywords behind the ranking boost: bitcoin in title or slug, an up/down crypto slug, a 15-minute market.
BTC_KEYWORDS = ["btc", "bitcoin", "btcusdt", "btc-usd"]
CRYPTO_SLUG_KEYWORDS = ["btc-updown", "eth-updown", "sol-updown", "xrp-updown"]
FIFTEEN_MIN_KEYWORDS = ["15m", "15-min", "15 min", "15min"]


def _any_contains(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def category(title: Column) -> Column:
    t = F.lower(F.coalesce(title, F.lit("")))
    expr = None
    for name, words in CATEGORY_KEYWORDS:
        cond = _any_contains(t, words)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def opportunity_score(title: Column, slug: Column, kind: Column, net: Column, secs: Column, liquidity: Column,
                      volume: Column) -> Column:
    """Composite rank score: keyword boost + expiry urgency + 20 x net + capped liquidity + volume bonus
    + 10 for multi-outcome - 25 when unprofitable after fees."""
    t = F.lower(F.coalesce(title, F.lit("")))
    s = F.lower(F.coalesce(slug, F.lit("")))
    is_btc = _any_contains(t, BTC_KEYWORDS) | _any_contains(s, BTC_KEYWORDS)
    is_crypto = _any_contains(s, CRYPTO_SLUG_KEYWORDS)
    is_15 = _any_contains(t, FIFTEEN_MIN_KEYWORDS) | _any_contains(s, FIFTEEN_MIN_KEYWORDS)
    boost = F.when((is_crypto | is_btc) & is_15, 500).when(is_btc, 100).when(is_15, 80).otherwise(0)
    urgency = (
        F.when((secs > 0) & (secs <= 900), 200).when((secs > 0) & (secs <= 3600), 150)
        .when((secs > 0) & (secs <= 86400), 100).when((secs > 0) & (secs <= 604800), 50).otherwise(10)
    )
    vol = F.coalesce(volume, F.lit(0.0))
    vol_bonus = F.when(vol > 10000, 8).when(vol > 1000, 3).otherwise(0)
    score = (
        boost + urgency + 20 * net + F.least(F.coalesce(liquidity, F.lit(0.0)) / 100, F.lit(15.0)) + vol_bonus
        + F.when(kind == "multi", 10).otherwise(0) - F.when(net < 0, 25).otherwise(0)
    )
    return F.round(score.cast("double"), 2)


def rank_opportunities(binary: DataFrame, multi: DataFrame, docs: DataFrame) -> DataFrame:
    """Binary and multi-outcome opportunities, tagged by keyword category and ranked by composite score.

    The global ranking runs over opportunities (one per market or event), not over raw documents."""
    events = latest_fetch(docs, "id").select(F.col("id").alias("event_id"), "title", "slug")
    market_liq = _exploded_markets(docs).select(
        F.col("m.id").alias("market_id"), F.col("m.liquidityNum").alias("liquidity"),
        as_double(F.col("m.volume")).alias("volume"),
    )
    b = binary.join(events, "event_id").join(market_liq, "market_id", "left").select(
        "event_id", "title", "slug", F.lit("binary").alias("kind"), F.col("market_id").alias("ref"),
        "net", "roi", "secs_to_expiry", "liquidity", "volume",
    )
    mm = multi.crossJoin(F.broadcast(_as_of(docs, None))).select(
        "event_id", "title", "slug", F.lit("multi").alias("kind"), F.col("event_id").alias("ref"),
        "net", "roi", secs_to_expiry(parse_ts(F.col("first_end")), F.col("_as_of")).alias("secs_to_expiry"),
        F.col("min_liquidity").alias("liquidity"), F.col("total_volume").alias("volume"),
    )
    u = b.unionByName(mm).withColumn("category", category(F.col("title")))
    u = u.withColumn("score", opportunity_score(
        F.col("title"), F.col("slug"), F.col("kind"), F.col("net"), F.col("secs_to_expiry"), F.col("liquidity"),
        F.col("volume"),
    ))
    w = Window.orderBy(F.col("score").desc(), F.col("kind"), F.col("ref"))
    return u.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- order books


def _levels(col: Column, descending: bool) -> Column:
    parsed = F.transform(col, lambda l: F.struct(as_double(l["price"]).alias("p"), as_double(l["size"]).alias("s")))
    ok = F.filter(parsed, lambda l: l["p"].isNotNull() & l["s"].isNotNull() & (l["p"] > 0) & (l["s"] > 0))
    if descending:
        return F.array_sort(ok, lambda a, b: F.when(a["p"] > b["p"], -1).when(a["p"] < b["p"], 1).otherwise(0))
    return F.array_sort(ok, lambda a, b: F.when(a["p"] < b["p"], -1).when(a["p"] > b["p"], 1).otherwise(0))


def _depth(levels: Column, n: int) -> Column:
    return F.aggregate(F.slice(levels, 1, n), F.lit(0.0), lambda acc, l: acc + l["s"])


def top_of_book(messages: DataFrame, depth_levels: int = 3) -> DataFrame:
    """Best bid and ask, spread, depth and mid for every book snapshot message."""
    books = messages.filter(F.col("event_type") == "book").select(
        "seq", "asset_id", "recv_ts", "last_trade_price",
        _levels(F.coalesce("bids", F.array()), True).alias("_b"),
        _levels(F.coalesce("asks", F.array()), False).alias("_a"),
    )
    has_bid = F.size("_b") > 0
    has_ask = F.size("_a") > 0
    bid = F.try_element_at("_b", F.lit(1))["p"]
    ask = F.try_element_at("_a", F.lit(1))["p"]
    ltp = as_double(F.col("last_trade_price"))
    mid = (
        F.when(has_bid & has_ask & ((ask - bid) < 0.5), (bid + ask) / 2)
        .when((ltp > 0) & (ltp < 1), ltp)
        .when(has_bid & has_ask, (bid + ask) / 2)
        .when(has_bid, bid)
        .when(has_ask, ask)
        .otherwise(F.lit(0.5))
    )
    best_bid = F.coalesce(bid, F.lit(0.0))
    best_ask = F.coalesce(ask, F.lit(1.0))
    return books.select(
        "seq", "asset_id", "recv_ts",
        best_bid.alias("best_bid"),
        best_ask.alias("best_ask"),
        F.when(has_bid, best_ask - best_bid).otherwise(F.lit(0.0)).alias("spread"),
        _depth(F.col("_b"), depth_levels).alias("bid_depth"),
        _depth(F.col("_a"), depth_levels).alias("ask_depth"),
        mid.alias("mid"),
    )


def token_sides(catalog_df: DataFrame) -> DataFrame:
    """(token, slug, side) for both tokens of every catalogued market."""
    return catalog_df.select(
        "slug", "asset", "interval_secs", "start_ts", "end_ts",
        F.explode(F.array(
            F.struct(F.col("up_token").alias("asset_id"), F.lit("UP").alias("side")),
            F.struct(F.col("down_token").alias("asset_id"), F.lit("DOWN").alias("side")),
        )).alias("t"),
    ).select("slug", "asset", "interval_secs", "start_ts", "end_ts", "t.asset_id", "t.side")


def pair_quotes(tops: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """UP and DOWN books of a market side by side, at every book message of either token.

    Each side's latest quote is carried forward in time within the market (an as-of join done with one
    window over the market's messages), then total ask, gap, net and the quality flags are derived.
    """
    t = tops.join(token_sides(catalog_df), "asset_id")
    is_up = F.col("side") == "UP"
    quote = F.struct("best_bid", "best_ask", "spread", "mid", "bid_depth", "ask_depth")
    w = Window.partitionBy("slug").orderBy("recv_ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    q = t.select(
        "slug", "seq", "recv_ts",
        F.last(F.when(is_up, quote), ignorenulls=True).over(w).alias("u"),
        F.last(F.when(~is_up, quote), ignorenulls=True).over(w).alias("d"),
    ).filter(F.col("u").isNotNull() & F.col("d").isNotNull())
    # Near-identical mids mean the DOWN book mirrors UP; use the complement.
    d_mid = F.when((F.abs(F.col("u.mid") - F.col("d.mid")) < 0.005) & F.col("u.mid").between(0.05, 0.95), 1 - F.col("u.mid")).otherwise(F.col("d.mid"))
    total_ask = F.col("u.best_ask") + F.col("d.best_ask")
    mids = F.col("u.mid") + d_mid
    return q.select(
        "slug", "seq", "recv_ts",
        F.col("u.best_bid").alias("up_bid"), F.col("u.best_ask").alias("up_ask"), F.col("u.mid").alias("up_mid"),
        F.col("d.best_bid").alias("down_bid"), F.col("d.best_ask").alias("down_ask"), d_mid.alias("down_mid"),
        total_ask.alias("total_ask"),
        (100 * (1 - total_ask)).alias("gap"),
        (100 * (1 - total_ask) - WINNER_FEE_POINTS).alias("net"),
        ((mids < 0.70) | (mids > 1.12) | (total_ask < 0.50) | (total_ask > 1.15)).alias("pathological"),
        ((F.col("u.spread") >= 0.5) | (F.col("d.spread") >= 0.5) | (F.col("u.best_ask") >= 1.0)
         | (F.col("d.best_ask") >= 1.0)).alias("illiquid"),
    )
