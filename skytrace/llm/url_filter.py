"""URL filtering: explicit allow and block rules, and a logistic regression on hashed character
n-grams of host and path for the URLs that no rule covers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.ngrams import ngram_buckets

SIZES = range(3, 6)
BITS = 16
#: Log-odds of a URL that says nothing either way.
BIAS = -1.5

#: Names of made-up hosts that aren't worth keeping, by kind.
BAD_HOSTS = {
    "gambling": (
        "casino-royal online-casino-club royalcasino24 sports-betting-tips bets-today bestbetting poker-room-live slots-free-spins jackpot-city roulette-bonus lucky-bingo-games megaslots"
        " blackjack-online casino-games gambling-sites bet-on-football poker-casino jackpot-slots online-gambling live-betting-odds"
    ),
    "medicine": (
        "discount-pills pills-online-shop buy-viagra-now cheap-meds-direct no-prescription-pharmacy weight-loss-pills miracle-diet-drops steroids-shop genericpharmacy buy-cialis-cheap"
        " cheap-viagra online-pharmacy-cheap diet-pills pill-shop cheap-cialis-pills buy-meds-online slimming-pills"
    ),
    "adult": (
        "adult-cams xxx-tube hot-sex-videos porn-movies-free nude-webcam-girls escort-dates sexchat-live adult-dating-now milfporn xxx-pics"
        " porn-tube sex-cams free-porn-videos adult-videos xxx-adult-movies sexy-girls-chat nude-pics adult-toys-sex"
    ),
    "advertising": (
        "ads-server click-ads pop-ads banner-exchange track-clicks ad-tracking-pixel adserving affiliate-clicks popunder-traffic adtracker"
        " ads-network online-ads-clicks ads-banner pop-up-ads click-tracker ads-delivery adclicks trackads"
    ),
    "spam": (
        "spam-blast bulk-email-sender spammer-tools email-spam-lists mass-mailing-leads comment-spam-bot spamlinks free-traffic-spam"
        " spam-mailer email-spam bulk-mail-spam spam-comments spam-network anti-captcha-spam"
    ),
    "link farms": (
        "link-farm-network buy-backlinks seo-backlinks-cheap linkfarm-directory content-farm-articles article-spinner free-links-exchange seo-rank-booster pbn-links domain-parking-page"
        " link-farm backlinks-farm link-exchange-seo buy-links-cheap seo-links content-farm paid-links-seo backlink-directory"
    ),
    "fraud": "free-iphone-winner claim-your-prize verify-account-login secure-bank-login-update crypto-doubler get-rich-quick earn-money-fast bitcoin-giveaway paypa1-login lottery-winner-claim",
    "loans": (
        "payday-loans-fast instant-cash-loan bad-credit-loans quick-cash-advance no-credit-check-loans fastloans"
        " payday-cash instant-payday fast-cash-loans cheap-loans-online"
    ),
    "copies": (
        "replica-watches cheap-rolex-replica fake-handbags-outlet cheap-jerseys-wholesale replica-shoes discount-luxury-bags"
        " fake-watches cheap-replica-bags replica-rolex-watches"
    ),
    "piracy": (
        "free-movies-download crack-keygen-download warez-downloads torrent-cracked-games serial-keys-free free-mp3-downloads full-version-crack"
        " cracked-software torrent-movies keygen-crack warez-torrent"
    ),
    "essays": "write-my-essay-cheap buy-essays-online essay-writing-service cheap-term-papers",
    "malware": "free-virus-scan-now driver-update-free pc-speed-booster toolbar-installer flash-player-update-free codec-download",
}
#: Names of made-up hosts of ordinary sites.
GOOD_HOSTS = """
    library news gardener weather university museum recipes traveller townhall science railways history theatre mountains hospital
    school painter forest maths encyclopedia letters parliament astronomy football carpenter orchestra poems botanics stationery
    city-council national-archive daily-herald evening-post morning-star local-history open-data river-trust bird-watching
    chess-club farm-museum organic-farm farmers-market family-farm fire-brigade public-transport bus-timetable airport harbour
    physics chemistry biology geology medicine-journal health-service nursing pharmacy-school dentist veterinary animal-shelter
    bookshop publisher printing magazine radio television film-festival photography architecture sculpture ceramics knitting
    woodwork gardening-tips cooking bakery vineyard restaurant hotel campsite hiking cycling sailing swimming athletics tennis
    cricket rugby marathon gymnastics software-docs programming databases compilers linux-users electronics robotics engineering
    bridge-building steelworks textile furniture plumbing insurance savings-bank credit-union accounting law-society court-records
    police election statistics census economics philosophy theology languages dictionary grammar translation linguistics
    kindergarten students scholarship research-institute laboratory observatory climate oceanography volcano earthquake
    folk-music jazz-club piano violin choir opera ballet puppet-theatre comics novels poetry-foundation essayists biography
    genealogy village parish cathedral monastery castle ruins archaeology antiques stamps coins model-trains aviation
    linked-data tracking-storms winter-sports adventure advice address-book administration clickwork free-library freedom-press
    cheddar watchmaker bettina-keller analysis sussex middlesex essex-county
""".split()
PATHS = ("/", "/en/12", "/news/2021/05", "/index.html", "/fr/9.html", "/a/401", "/es/77", "/about", "/de/6", "/en/3", "/archive/18")


def _labelled(names: list[str], label: int) -> list[tuple[int, str]]:
    start = ("https://", "http://www.", "https://blog.", "http://", "https://www.", "http://m.", "https://")
    end = ("example", "example.com", "example.org", "example.net", "test")
    return [(label, f"{start[i % 7]}{name}.{end[i % 5]}{PATHS[i % 11]}") for i, name in enumerate(names)]


#: Labelled URLs to learn from: 1 for those to block, 0 for ordinary sites. Both kinds have the same
#: prefixes, endings and paths, so only the names tell them apart.
LABELLED_URLS = (*_labelled(" ".join(BAD_HOSTS.values()).split(), 1), *_labelled(GOOD_HOSTS, 0))


@dataclass
class UrlModel:
    """Logistic regression weights per n-gram bucket."""

    weights: np.ndarray
    bias: float

    def score(self, host: str | None, path: str | None) -> float:
        """Probability that a URL should be blocked; 0 for one without host and path."""
        grams = _grams(host, path)
        if not len(grams):
            return 0.0
        logit = self.bias + (float(self.weights[grams].sum()) / np.sqrt(len(grams)))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _grams(host: str | None, path: str | None) -> np.ndarray:
    return np.unique(ngram_buckets(f"{host or ''} {path or ''}".strip(), SIZES, BITS))


def fit(urls: list[tuple[str, str]], labels: list[int], epochs: int = 300, rate: float = 0.5, decay: float = 0.002) -> UrlModel:
    """Full-batch gradient descent on (host, path) pairs, with weight decay. The bias stays at
    BIAS, so that a URL is blocked only for what is in it."""
    bags = [_grams(*url) for url in urls]
    used = np.unique(np.concatenate(bags))
    rows = np.zeros((len(bags), len(used)), np.float32)
    for row, bag in zip(rows, bags, strict=True):
        row[np.searchsorted(used, bag)] = 1 / np.sqrt(max(len(bag), 1))
    target, weights = np.array(labels, np.float32), np.zeros(len(used), np.float32)
    for _ in range(epochs):
        error = 1 / (1 + np.exp(-(rows @ weights + BIAS))) - target
        weights -= rate * (rows.T @ error / np.sqrt(len(bags)) + decay * weights)
    out = np.zeros(1 << BITS, np.float32)
    out[used] = weights
    return UrlModel(out, BIAS)


def split_url(url: str) -> tuple[str, str]:
    """Host and path of a URL, as ``url_parts`` gives them."""
    rest = url.partition("://")[2]
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    path = rest[cut:].partition("?")[0].partition("#")[0]
    return rest[:cut], path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of each URL; both empty without a ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null. ``example.org/es/`` fits that host and all its
    subdomains where the path starts with ``/es/``. Meant for a short, hand-kept list."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def block_score(model: UrlModel) -> Callable[[Column | str, Column | str], Column]:
    """A function of host and path columns that gives the model's score."""

    @F.pandas_udf("double")
    def score(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([model.score(*x) for x in zip(host, path, strict=True)], dtype="float64")

    return score


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` without ``url`` but with host, path, rule, score and verdict (``allow`` or
    ``block``): the verdict of the longest fitting rule in ``rules``, else the model's."""
    host, path = url_parts(F.col(url))
    rows = pages.select(*(c for c in pages.columns if c not in (url, "host", "path", "rule", "score", "verdict")), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*rules])).withColumn("score", block_score(model)("host", "path"))
    ruled = F.coalesce(F.lit(None).cast("string"), *(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()))
    return rows.withColumn("verdict", F.coalesce(ruled, F.when(F.col("score") >= threshold, "block").otherwise("allow")))
