"""Synthetic labelled snippets for training the secret filter until reviewed findings are available.

Snippets are generated by inserting different types of values into context templates. Every value is derived from a
hash of its row number, so none is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    inline,
    left,
    lit,
    pmod,
    printf,
    regexp_replace,
    sha2,
    struct,
    translate,
    unhex,
    upper,
)

from demandloom.llm.expressions import constant

_SECRET_KEYS = (
    "password",
    "passwd",
    "db_password",
    "secret",
    "client_secret",
    "token",
    "auth_token",
    "apiKey",
)
_MORE_SECRET_KEYS = (
    "api_key",
    "access_key",
    "SECRET_KEY",
    "API_TOKEN",
    "PASSWORD",
    "TOKEN",
    "private_key",
    "pwd",
)
_DIGEST_KEYS = (
    "commit",
    "sha256",
    "checksum",
    "etag",
    "request_id",
    "uuid",
    "integrity",
    "revision",
    "public_key",
)
_PLAIN_KEYS = (
    "Note",
    "name",
    "title",
    "contact",
    "host",
    "class",
    "Tel",
    "ref",
    "Beispiel",
    "type",
    "q",
    "value",
)
_ASSIGNMENT_TEMPLATES = (
    "{}=%s",
    '{} = "%s"',
    "{}: %s",
    '"{}": "%s",',
    "{}='%s';",
    "{} = %s",
)
_SENTENCE_TEMPLATES = (
    "%s",
    "see %s for it",
    "und dann %s ist",
    "(%s)",
    '"%s"',
    "| %s |",
    "%s,",
    "pour le %s.",
)
_FILLERS = (
    "",
    "\n",
    " and so it was ",
    ". Then the ",
    " de la casa ",
    "\n# settings\n",
    " ist nicht ",
    " | ",
    "!! ",
)
_PATHS = (
    None,
    "web",
    "crawl/page",
    "src/app.py",
    "config/prod.yml",
    ".env",
    "docs/guide.md",
    "tests/test_api.py",
)
_SAMPLE_PATHS = ("tests/fixtures/users.json", "examples/demo.py", "docs/tutorial.md")
_LOCK_PATHS = ("package-lock.json", "go.sum", "poetry.lock", "static/app.min.js")

_PLACEHOLDERS = (
    "your_api_key_here",
    "changeme",
    "xxxxxxxxxxxxxxxx",
    "********",
    "REPLACE_ME",
    "example-token-12345",
)
_REFERENCES = (
    "$DB_PASSWORD",
    "os.environ",
    "config.secret_key",
    "get_password",
    "self.access_token",
    "userPassword",
)
_WORDS = (
    "required",
    "string",
    "undefined",
    "default",
    "optional",
    "invalid",
    "expired",
    "process.env.API_KEY",
)
_PROSE = (
    "something",
    "Verantwortung",
    "quelquefois",
    "información",
    "yesterday,",
    "Wednesday.",
    "BREAKING!!",
)
_NAMES = (
    "convert_utf8_to_base64_string",
    "2024-03-17T08",
    "assets/img/photo_2023_large",
    "x86_64-unknown-linux-gnu",
)
_WEAK_STEMS = (
    "hunter",
    "Summer",
    "Tr0ub4dor",
    "letmein",
    "Qwerty!",
    "s3cr3t-",
    "P@ssw0rd",
    "dragon_",
)


def generate_example_snippets(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows with a `text` snippet, the `planted` value in it, a `path` and an `is_secret` label."""
    digests = concat(
        *(sha2(format_string(f"{seed}/{i}/%d", "id"), 512) for i in range(2))
    )
    rows = spark.range(count, numPartitions=4).withColumn("hex", digests)
    rows = rows.withColumn(
        "base64", regexp_replace(F.base64(unhex("hex")), r"[\s=]", "")
    )
    categories = [
        struct(
            array(*values)[_random_index(len(values), "value")].alias("planted"),
            _random_choice(contexts, "place").alias("place"),
            _random_choice(paths, "path").alias("path"),
            lit(is_secret).alias("is_secret"),
        )
        for is_secret, values, contexts, paths in _example_categories()
    ]
    sampled = rows.select(
        "hex", inline(array(array(*categories)[_random_index(len(categories), "kind")]))
    )
    snippet = concat(
        _random_choice(_FILLERS, "before"),
        printf("place", "planted"),
        _random_choice(_FILLERS[:-1], "after"),
    )
    return sampled.select(snippet.alias("text"), "planted", "path", "is_secret")


def _example_categories() -> (
    list[tuple[bool, Sequence[Column], Sequence[str], Sequence[str | None]]]
):
    """Return an (is_secret, values, context templates, file paths) tuple for each example category."""
    hexadecimal = col("hex")
    base64 = col("base64")
    alphanumeric = translate(base64, "+/", "")
    digits = translate(hexadecimal, "abcdef", "")

    def make_value(
        characters: Column,
        min_length: int,
        max_length: int,
        prefix: str = "",
        suffix: str = "",
    ) -> Column:
        return concat(
            lit(prefix),
            left(
                characters,
                min_length + _random_index(max_length - min_length + 1, "length"),
            ),
            lit(suffix),
        )

    hashes = [
        make_value(hexadecimal, 16, 64),
        make_value(hexadecimal, 40, 40),
        make_value(upper(hexadecimal), 16, 40),
    ]
    uuid = regexp_replace(
        left(hexadecimal, lit(32)), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    random_strings = [make_value(alphanumeric, 24, 64), make_value(base64, 32, 86)]
    known_format_secrets = [
        make_value(upper(alphanumeric), 16, 16, "AKIA"),
        make_value(upper(regexp_replace(alphanumeric, r"\d", "")), 16, 16, "AKIA"),
        make_value(upper(hexadecimal), 16, 16, "ASIA"),
        make_value(alphanumeric, 36, 36, "ghp_"),
        make_value(hexadecimal, 32, 48, "sk-"),
        make_value(alphanumeric, 24, 32, "sk_live_"),
        make_value(alphanumeric, 35, 35, "AIza"),
        make_value(digits, 24, 36, "xoxb-"),
        make_value(alphanumeric, 40, 80, "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxIn0."),
        make_value(
            base64,
            64,
            170,
            "-----BEGIN PRIVATE KEY-----\n",
            "\n-----END PRIVATE KEY-----",
        ),
    ]
    weak_passwords = [
        concat(_random_choice(_WEAK_STEMS, "word"), make_value(digits, 1, 4))
    ]
    passwords = [
        make_value(alphanumeric, 8, 20),
        make_value(alphanumeric, 8, 16, "#", "!"),
        make_value(hexadecimal, 10, 24, suffix="$%"),
    ]
    placeholders = [
        _random_choice(options, "word")
        for options in (_PLACEHOLDERS, _REFERENCES, _WORDS)
    ]
    masked_keys = [
        make_value(upper(alphanumeric), 9, 9, "AKIA", "EXAMPLE"),
        make_value(lit("x" * 36), 24, 36, "ghp_"),
    ]
    email = make_value(digits, 1, 3, "ann.", "@mail.example.org")
    benign_values = [
        make_value(digits, 6, 19),
        make_value(digits, 16, 16),
        _random_choice(_PROSE, "word"),
        _random_choice(_NAMES, "word"),
        email,
    ]

    secret_contexts = _assignment_contexts((*_SECRET_KEYS, *_MORE_SECRET_KEYS))
    mention_contexts = (
        "Authorization: Bearer %s",
        "the token is %s",
        "my api key %s",
        'secret | "%s"',
        "--password %s",
    )
    url_contexts = (
        "postgres://app:%s@db.example.org/shop",
        "https://bot:%s@example.com",
    )
    digest_contexts = (
        *_assignment_contexts(_DIGEST_KEYS),
        "fixed in commit %s",
        "checksum %s",
        "data:image/png;base64,%s",
    )
    neutral_contexts = (*_SENTENCE_TEMPLATES * 9, *_assignment_contexts(_PLAIN_KEYS))
    return [
        (True, [*hashes, uuid, *random_strings, *passwords], secret_contexts, _PATHS),
        (True, [*hashes, *passwords], secret_contexts, _PATHS),
        (True, [*hashes, *random_strings], mention_contexts, _PATHS),
        (
            True,
            [*weak_passwords, make_value(alphanumeric, 8, 20)],
            (*secret_contexts, *url_contexts * 20),
            _PATHS[:-2],
        ),
        (
            True,
            known_format_secrets,
            (*neutral_contexts, *secret_contexts, *digest_contexts),
            _PATHS,
        ),
        (True, known_format_secrets, neutral_contexts, _PATHS),
        (True, random_strings, neutral_contexts, _PATHS),
        (False, placeholders, (*secret_contexts, *url_contexts * 10), _PATHS),
        (False, masked_keys, (*neutral_contexts, *secret_contexts), _PATHS),
        (False, weak_passwords, secret_contexts, _SAMPLE_PATHS),
        (False, [*hashes, uuid, *random_strings], digest_contexts, _PATHS),
        (False, [*hashes, *random_strings], neutral_contexts, _LOCK_PATHS),
        (False, [*hashes, uuid, *placeholders], neutral_contexts, _PATHS),
        (False, benign_values, neutral_contexts, _PATHS),
    ]


def _assignment_contexts(keys: Sequence[str]) -> list[str]:
    return [template.format(key) for key in keys for template in _ASSIGNMENT_TEMPLATES]


def _random_index(num_options: int, salt: str) -> Column:
    return pmod(F.hash("hex", lit(salt)), lit(num_options))


def _random_choice(options: Sequence[str | None], salt: str) -> Column:
    return constant(options, "array<string>")[_random_index(len(options), salt)]
