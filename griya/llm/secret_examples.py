"""Synthetic training examples for the secret tagger.

Real secrets must not be collected into a training set, so the tagger learns from random values in
the formats and contexts in which credentials usually leak, and from benign lookalikes.
Half of the examples are small synthetic code or config files, so that the tagger sees whole files
of this type and learns not to flag their identifiers.
"""

import random
import re
import string

# In a format, <a12> expands to 12 random characters from alphabet a, and <a8-12> to between 8 and 12.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "e": "=",
    "h": "-",
    "l": string.ascii_lowercase,
    "p": string.ascii_letters + string.digits + "!#$%&*",
    "s": "!#$%&*_~/|",
    "u": string.ascii_letters + string.digits + "-_",
    "x": "0123456789abcdef",
    "L": string.ascii_uppercase,
    "U": string.ascii_uppercase + string.digits,
    "X": "0123456789ABCDEF",
}
# <w2> expands to two capitalised words of an identifier, and <i1> to an identifier in a common naming style.
_COMPOUNDS = {
    "w": (*["<L1><l2-8>"] * 5, "<L1><l2-6><d1-3>", "<L2-4>"),
    "i": (
        *["<l1-9>"] * 3,
        *["<l2-6><w1-4>"] * 2,
        "<l3-5><d1-3><w1-3>",
        "<w2-6>",
        "<l2-8>_<l2-8>",
        "_<l3-8>",
        "<l2-7>_<l2-7><d0-2>_<l2-8>",
        "<L2-8>_<L2-8><d0-2>",
        "<L3-9>_<L2-8><d0-3>_<L2-8>_<L2-6><d0-3>",
    ),
}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

# Formats that are secrets in any context.
KEY_FORMATS = (
    "ghp_<a36>",
    "github_pat_<a22>_<a59>",
    "glpat-<u20>",
    "xoxb-<d12>-<d13>-<a24>",
    "sk_live_<a24-32>",
    "sk-<a32-48>",
    "AIza<u35>",
    "AKIA<U16>",
    "ASIA<U16>",
    "npm_<a36>",
    "hf_<a34>",
    "SG.<u22>.<u43>",
    "eyJ<u17-33>.eyJ<u30-70>.<u43>",
    "<x32-64>",
    "<a28-48>",
)
# Formats that are secrets only in one of the SECRET_CONTEXTS.
PASSWORD_FORMATS = (
    "<a8-24>",
    "<x12-23>",
    "<X16-40>",
    "<b40>",
    "<b22-42>==",
    "<a2><p7-14><a1>",
    "<L1><l4-8><d2-4>",
)
# Formats of benign values.
BENIGN_FORMATS = (
    "<x8>-<x4>-<x4>-<x4>-<x12>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "v<d1>.<d1-2>.<d1-2>",
    "20<d2>-0<d1>-1<d1>",
    "<d1-18>",
    "+<d1-2> (<d3>) <d3>-<d4>",
    "<l3-12>.<d1-2>@<l4-7><d1>.example.com",
    "https://example.org/<l3-8>/<d2-6>",
    "<x7>",
    "<l3-6><L1><l3-8><L1><l3-8>",
    "<L3-8>_<L3-8>",
    "<l3-8>_<l3-8>_<d1>",
    "<l12-30>",
    "<L8-24>",
    "<l2-6><d1-3>",
    "#<x6>",
    "<L1><l4-8><d2-4>",
    "<l3-8>-<l3-8>",
    "/<l3-5>/<l3-8>/<l3-8>.<l2-3>",
    "<e3-20>",
    "<h3-20>",
    "<s3-9>",
    "<L1><l3-8><L1><l3-8>",
    "<L1><l3-8><L1><l3-8><L1><l3-8>",
    "<L1><l3-12>",
    "<l3-12>",
    "<l3-8>.<l3-8>(<l1-6>)",
    *["<i1>"] * 6,
    "<i1>(<i1>, <i1>)",
    "<i1>.<i1>",
    "0x<X2-16>",
    "https://<l3-8>.example.com/<i1>/<i1>?<l1-5>=<d1-4>",
)

# In a context template, {} is the placeholder for the value and NAME for its key name.
_ASSIGNMENT_TEMPLATES = (
    "NAME={}",
    "NAME = {}",
    'NAME = "{}"',
    "NAME: {}",
    "NAME: '{}'",
    '"NAME": "{}",',
    "export NAME={};",
)
SECRET_CONTEXTS = (
    *_ASSIGNMENT_TEMPLATES,
    "the NAME is {}",
    "my NAME is {}.",
    "<l2-5> NAME is {}",
    "--NAME {}",
    "--NAME={}",
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "<l5-8>://<l3-8>:{}@<l2-8>.example.com/<l3-6>",
    "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
)
PLAIN_CONTEXTS = (
    "{}",
    "{}",
    "{}",
    "{},",
    "{}.",
    "({})",
    '"{}"',
    '<i1>("{}");',
    *_ASSIGNMENT_TEMPLATES[:4],
    "the NAME is {}",
)
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "client_secret",
    "auth_token",
    "credential",
    "db_pass",
    "<l2-8>_token",
    "<l2-8>_credential",
    "<l2-8>_password",
)
BENIGN_NAMES = (
    "id",
    "name",
    "version",
    "host",
    "path",
    "user",
    "request_id",
    "title",
    *["<l3-8>", "<l3-8>_<l3-8>"] * 4,
)
# Text that mentions a secret without revealing its value.
BENIGN_MENTIONS = (
    "the NAME is required",
    "the NAME is <l3-9>",
    "reset your NAME <l2-8>",
    "NAME = None",
    "NAME: ${<L5-9>}",
    'NAME = os.environ["<L5-9>"]',
    "NAME: ********",
    "a NAME of <d1-2> characters",
    "NAME = <l3-6><w1-2>(<i1>)",
    "NAME = <l3-8>.<l3-8>()",
    "self.NAME = NAME",
    "if NAME is None:",
    "NAME: str",
    "<i1>(<l3-8>, NAME)",
    "NAME_<l3-8> = <d1-4>",
)
# Templates for lines of code and config.
BENIGN_LINES = (
    "<i1> = <i1>(<i1>, <i1>)",
    "def <i1>(self, <i1>=None):",
    "return <i1>.<i1>[<d1-2>]",
    "import <l2-8>.<l2-8>.<w1-4>",
    "class <w2-5>(<w1-4>):",
    "const <i1> = new <w2-4>();",
    "if (<i1> != null) {",
    "}",
    "self.<i1> = <i1>",
    "@<w1-4>",
    '<i1>.<i1>("<l3-8> <l3-8>", <i1>);',
    "# <l2-8> <i1> <l2-8>",
    "[<l3-8>]",
    '"<i1>": "<i1>",',
    "<i1>: <d1-5>",
    "<i1>=true",
    "- <i1>",
    "<i1>(<i1>=<i1>, <i1>=<d1-3>)",
    "'<i1>', '<i1>',",
    "<i1> += <i1> * <d1-3>.<d1-9>",
    "GITHUB_<L3-10>=<l3-8>",
    "https://github.com/<l3-8>/<i1>",
    "npm install <l3-8>",
    "<L3-8>_<L3-8>: <w1-3> = <i1>",
    "'(?P<<i1>>%<L1>:%<L1>)'",
)


def plant(passage: str, rng: random.Random) -> tuple[str, tuple[int, int] | None]:
    """Insert a synthetic value at a word boundary of ``passage``. Return the text and the value's span, or None if benign."""
    formats, contexts, names, is_secret = rng.choices(
        [
            (KEY_FORMATS, PLAIN_CONTEXTS, BENIGN_NAMES + SECRET_NAMES, True),
            (KEY_FORMATS + 3 * PASSWORD_FORMATS, SECRET_CONTEXTS, SECRET_NAMES, True),
            (BENIGN_FORMATS, PLAIN_CONTEXTS, BENIGN_NAMES, False),
            (("",), BENIGN_MENTIONS, SECRET_NAMES, False),
        ],
        weights=[2, 3, 4, 1],
    )[0]
    name = rng.choice([str.lower, str.lower, str.upper, str.title])(
        _fill_template(rng.choice(names), rng)
    )
    prefix, _, suffix = (
        _fill_template(rng.choice(contexts), rng).replace("NAME", name).partition("{}")
    )
    value = _fill_template(rng.choice(formats), rng)
    words = passage.split(" ")
    insert_index = rng.randint(0, len(words))
    lines_before, lines_after = (
        (_generate_benign_lines(rng), _generate_benign_lines(rng))
        if rng.random() < 0.5
        else ([], [])
    )
    separator = "\n" if lines_before else " "
    head = separator.join([" ".join(words[:insert_index]), *lines_before, prefix])
    example = separator.join(
        [head + value + suffix, *lines_after, " ".join(words[insert_index:])]
    )
    return example, (len(head), len(head) + len(value)) if is_secret else None


def _generate_benign_lines(rng: random.Random) -> list[str]:
    return [
        _fill_template(line, rng)
        for line in rng.choices(BENIGN_LINES, k=rng.randint(1, 2))
    ]


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        count = rng.randint(int(match[2]), int(match[3] or match[2]))
        if match[1] in _COMPOUNDS:
            return _fill_template(
                "".join(rng.choices(_COMPOUNDS[match[1]], k=count)), rng
            )
        return "".join(rng.choices(_ALPHABETS[match[1]], k=count))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
