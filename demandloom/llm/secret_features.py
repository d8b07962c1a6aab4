"""Where a text may hold a credential, and the numbers by which such a candidate is judged. All are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    left,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from demandloom.functions.binding import let

CONTEXT_CHARS = 48

# The published shapes of common credentials.
FORMATS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----",
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    "github_token": r"(?i:gh[pousr]_|github_pat_)\w{20}",
    "gitlab_token": r"glpat-[\w-]{20}",
    "slack_token": r"(?i:xox[abprs]-)[\w-]{10}",
    "google_api_key": r"AIza[\w-]{35}",
    "prefixed_api_key": r"(?i:[sr]k_(?:live|test)_|sk-(?:[a-z]{2,8}-)?|hf_|npm_)[A-Za-z0-9]{20}",
    "json_web_token": r"eyJ[\w-]{8,2000}+\.eyJ",
}

# Words that are common in names, settings and stand-ins, and so unlikely in a random value.
DICTIONARY = """
access account admin api app application array asset auth base buffer cache change class client code config content
convert count create current data database default dev email env environ error expired false field file format from
function get handler hash header here home host http image img index info input invalid item json key large length
linux list load local login mail main manager message method model name new node none null number object optional
options param pass password path private process provider public read request required response result return secret
self server service session set settings string system test text the this time token true type undefined unknown
update url user util value version with word write your
""".split()

_SECRET_WORDS = r"pass(?:word|wd|phrase)|\bpass\b|pwd|secret|token|credential|bearer|authorization|(?<!public.)key\b"
_DIGEST_WORDS = r"commit|\bsha\d*\b|md5|checksum|hash\b|digest|etag|integrity|revision|uuid|[\W_]id\b|public|base64"
_PLACEHOLDER = r"(?i)example|your|change.?me|replace|dummy|sample|placeholder|redacted|x{5}|\*{5}|^[$%<{]"
_SAMPLE_PATH = (
    r"(?i)(?:^|[/_.-])(?:tests?|examples?|samples?|docs?|fixtures?|mocks?)(?:$|[/_.-])"
)
_CONFIG_PATH = (
    r"(?i)\.(?:env|ya?ml|ini|cfg|conf|toml|properties|pem)$|config|credential"
)
_GENERATED_PATH = r"(?i)[.-]lock\b|\.sum$|\.min\.|\.svg$|\.map$"

_LOGIN = r"://[^\s:/@]{1,64}+:"
_ASSIGNMENT = r"(?::=|=>|[=:])[ \t]{0,4}+"
_KEY_BODY = r"(?:(?:[^-]*+-(?!----)){0,8}+[^-]*+-----END [A-Z ]{11,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)"
_CANDIDATE_PREFIX = rf"""^(?:{_LOGIN}|{_ASSIGNMENT}["']?)?"""
_CANDIDATE = "|".join(
    [
        FORMATS["private_key"] + _KEY_BODY,
        _LOGIN + r"[^\s/]{3,256}(?=@)",
        _ASSIGNMENT
        + r"""(?:["'](?!\w++://)[^\s"']{6,}+|(?!//|\w++://)[^\s"',;&<>(){}\[\]=]{6,}+(?!=[^\s=])=*+)""",
        rf"(?<![\w+/-])(?=[\w+/-]{{15}})(?=[A-Za-z_+/-]*+\d|{'|'.join(FORMATS.values())})"
        r"""[\w+/-]++(?:\.[\w-]{10,}+)*+(?:={1,2}+(?![\w"'+/]))?""",
    ]
)


def segments(text: Column) -> Column:
    """A text cut after each candidate, as structs of the `plain` text up to it and the candidate's `value`.

    Candidates are private keys, passwords in URLs, assigned values, and long tokens with a digit or a known shape.
    Each has the `start` of its value in characters from 0, and some text `before` and `after` it. The last segment
    has an empty value. A text without a candidate gives null.
    """

    def cut(found: Column, gaps: Column) -> Column:
        def segment(gap: Column, at: Column, ends: Column) -> Column:
            match = coalesce(get(found, at), lit(""))
            lead = regexp_extract(match, _CANDIDATE_PREFIX, 0)
            context = lit(CONTEXT_CHARS)
            return struct(
                concat(gap, lead).alias("plain"),
                substr(match, F.length(lead) + 1).alias("value"),
                (get(ends, at) - F.length(match) + F.length(lead))
                .cast("long")
                .alias("start"),
                right(concat_ws("", get(found, at - 1), gap, lead), context).alias(
                    "before"
                ),
                left(get(gaps, at + 1), context).alias("after"),
            )

        lengths = transform(
            found, lambda match, at: F.length(gaps[at]) + F.length(match)
        )
        return let(
            let(lengths, _prefix_sums),
            lambda ends: transform(gaps, lambda gap, at: segment(gap, at, ends)),
        )

    return let(
        regexp_extract_all(text, lit(_CANDIDATE), 0),
        lambda found: when(
            size(found) > 0, let(split(text, _CANDIDATE), lambda gaps: cut(found, gaps))
        ),
    )


def kind(value: Column) -> Column:
    """The name of the format that a value has; null if it has none."""
    return coalesce(
        *(
            when(value.rlike(rf"(?<![A-Za-z0-9]){shape}"), name)
            for name, shape in FORMATS.items()
        )
    )


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """An array of doubles that describes a candidate. Missing context and a missing path count as empty."""
    before, after, path = (coalesce(part, lit("")) for part in (before, after, path))
    length = F.length(value)

    def share(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    longest_first = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    described = {
        "length": length,
        "changes of character class": rate(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
        ),
        "changes between letters and digits": rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "changes to upper case": rate("[a-z](?=[A-Z])"),
        "repeated characters": rate(r"(.)(?=\1)"),
        "digits": share(r"\d"),
        "hexadecimal digits": share(r"\p{XDigit}"),
        "dictionary coverage": share(f"(?i){longest_first}"),
        "known format": kind(value).isNotNull(),
        "stand-in": value.rlike(_PLACEHOLDER),
        "path of a sample": path.rlike(_SAMPLE_PATH),
        "path of settings": path.rlike(_CONFIG_PATH),
        "path of a generated file": path.rlike(_GENERATED_PATH),
        "named as a secret": before.rlike(
            rf"(?i)(?:(?:{_SECRET_WORDS})\W*|{_LOGIN})\z"
        ),
        "named as a digest": before.rlike(rf"(?i)(?:{_DIGEST_WORDS})\W*\z"),
        "secret mentioned nearby": concat_ws(" ", before, after).rlike(
            f"(?i){_SECRET_WORDS}"
        ),
        "assigned": before.rlike(rf"""{_ASSIGNMENT}["']?\z"""),
    }
    return array(*(feature.cast("double") for feature in described.values()))


def _prefix_sums(numbers: Column) -> Column:
    """By doubling strides, since appending to an array copies it, which is quadratic for a text full of candidates."""

    def add_earlier(sums: Column, doubling: Column) -> Column:
        stride = F.pow(2, doubling).cast("int")
        return transform(
            sums, lambda own, at: own + coalesce(get(sums, at - stride), lit(0))
        )

    return aggregate(sequence(lit(0), floor(log2(size(numbers)))), numbers, add_earlier)
