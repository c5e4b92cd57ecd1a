"""Finding credentials in texts, with a random forest against false alarms."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.minhash import text_blocks
from stockflow.llm.storage import stored
from stockflow.llm.wordcodes import text_bytes, word_codes

#: Parts of names that credentials are assigned to.
CREDENTIAL_WORDS = ("token", "secret", "passw", "pwd", "api_key", "apikey", "api-key", "access_key",
                    "access-key", "private key", "private_key", "auth", "credential", "bearer")
#: Parts of paths whose long strings are seldom credentials.
HARMLESS_PATHS = ("test", "example", "sample", "fixture", "mock", "vendor", "lock", "min.js")
#: Parts of values that stand in for a credential.
PLACEHOLDERS = ("example", "changeme", "your", "xxxx", "****", "dummy", "placeholder", "test")

# A long run of the characters of keys that has a digit, or a quoted value. An
# equals sign is part of a key only at its end, as padding.
_CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_.~-])(?=[A-Za-z+/_.~-]*[0-9])[A-Za-z0-9+/_.~-]{16,}(?:={1,2}(?![^\s\"',;)]))?"
    r"|(?<=[=:])\s?[\"'][^\s\"']{8,}[\"']")
_KEY_BLOCK = "[A-Z0-9 ]{0,30}PRIVATE KEY[A-Z ]{0,10}-----"
#: Keys that their form alone gives away.
_KNOWN_FORMAT = re.compile(
    rf"-----BEGIN {_KEY_BLOCK}(?:(?:(?!-----)[\s\S])*+-----END {_KEY_BLOCK}"
    r"|(?:\s*+[A-Za-z0-9+/=]{16,}+)*+)"
    r"|A(?:KIA|SIA)[A-Z0-9]{16}(?![A-Za-z0-9])|AIza[\w-]{35}"
    r"|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}"
    r"|xox[abeoprs]-[A-Za-z0-9-]{10,}|[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"
    r"|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+")
# What is assigned after a separator; an authorization scheme isn't part of it.
_SEPARATOR = re.compile("[=:]")
_ASSIGNED = re.compile(r">?[ \t]*(?:(?:[Bb]earer|[Bb]asic)[ \t]+)?"
                       r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"'=:][^\s\"']*))")
_CREDENTIAL_NAME = re.compile(
    r"(?:token(?!s|i[sz])|secret|passw|pwd|api[_-]?key|access[_-]key|private[_ -]key"
    r"|auth(?!or(?!i[sz]))|credential|bearer)[\w.-]*[\"'\]]*\s*:?$")
# Numbers and dates, web addresses without a key in them, and plain words.
_HARMLESS_FORM = re.compile(
    r"[0-9+/_.=~:-]+|(?!.*[A-Za-z0-9]{20})/*(?:[\w-]+\.)+[a-z]{2,}(?:/.*)?"
    r"|(?:[-_./:;]?[A-Z]?[a-z]++)++", re.DOTALL)
_DIGEST_WORD = r"(?:\bsha-?\d*|\bmd5|commit|revision|checksum|integrity|digest)"
_DIGEST_NAMED = re.compile(_DIGEST_WORD + r"\W*$")
_DIGEST_NEAR = re.compile(_DIGEST_WORD)
_NEAR = 40   # characters on either side whose words count as neighbours
_TELLING = 8   # shorter values may also be ordinary words elsewhere in the text

#: What the forest sees of a candidate.
FEATURES = ["length", "transitions", "dictionary", "digits", "variety", "harmless_path",
            "credential_word", "digest_word", "assigned", "quoted"]
#: What can settle a candidate where no findings are labelled. The forest sees none of it.
CUES = ["known_format", "placeholder", "named", "harmless_form"]
# A word is in the dictionary if it makes up this share of all words, so the
# dictionary has at most 100,000 words.
_DICTIONARY_SHARE = 1e-5


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of pairs of neighbouring bytes and of words in one task's texts."""
    pairs = np.zeros(65536, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            data, starts = text_bytes(block)
            pairs += np.bincount(data[:-1].astype(np.int64) * 256 + data[1:], minlength=65536)
            words, counts = np.unique(word_codes(data, starts, lower=True).codes, return_counts=True)
            often = counts > _DICTIONARY_SHARE / 10 * counts.sum()
            yield pa.RecordBatch.from_pydict({
                "is_word": np.full(often.sum() + 1, True),
                "key": np.append(words[often].view(np.int64), 0),
                "n": np.append(counts[often], counts[~often].sum())})
    some = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_pydict(
        {"is_word": np.full(len(some), False), "key": some, "n": pairs[some]})


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where strings that may be credentials start and end: long keys, quoted
    values, keys of a known format and all that is assigned to a credential's
    name. Those that overlap are one."""
    spans = [m.span() for m in _KNOWN_FORMAT.finditer(text)]
    for match in _CANDIDATE.finditer(text):
        value = match[0].strip().strip("\"'")
        start = match.start() + match[0].index(value)
        spans.append((start, start + len(value)))
    reached = 0
    for separator in _SEPARATOR.finditer(text):
        at = separator.start()
        if at >= reached and _CREDENTIAL_NAME.search(text[max(0, at - _NEAR):at].lower()):
            match = _ASSIGNED.match(text, at + 1)
            if match:
                spans.append(match.span(match.lastindex))
                reached = match.end()
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        elif end > start:
            merged.append((start, end))
    return merged


def _described(statistics: Callable[[], tuple[np.ndarray, frozenset]]) -> Callable:
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each candidate in the texts with its place and features."""
        transitions, dictionary = statistics()

        def known(words: list[str]) -> list[bool]:
            joined = pa.array([" ".join(words)])
            codes = word_codes(*text_bytes(joined), lower=True).codes
            return [int(c) in dictionary for c in codes.view(np.int64)]

        for batch in batches:
            rows: dict[str, list] = {k: [] for k in ("row", "start", "value", "features", "cues")}
            for row, (text, path) in enumerate(zip(batch.column(1).to_pylist(),
                                                   batch.column(2).to_pylist(), strict=True)):
                for start, end in candidate_spans(text or ""):
                    value = text[start:end]
                    before = text[max(0, start - _NEAR):start].lower()
                    around = before + text[end:end + _NEAR].lower()
                    name = re.sub(r"[=:]>?\s*(?:(?:bearer|basic)\s+)?[\"']?$", "", before)
                    named = name != before and bool(_CREDENTIAL_NAME.search(name))
                    placeholder = (any(x in value.lower() for x in PLACEHOLDERS)
                                   or len(set(value)) < min(5, len(value) / 2))
                    block = value.startswith("-----BEGIN")
                    letters = np.frombuffer(value.encode(), np.uint8).astype(np.int64)
                    parts = re.findall(r"[A-Za-z]{3,}", value)
                    covered = sum(len(w) for w, k in zip(parts, known(parts), strict=True) if k)
                    rows["row"].append(row)
                    rows["start"].append(start)
                    rows["value"].append(value)
                    rows["features"].append([
                        len(value), transitions[letters[:-1] * 256 + letters[1:]].mean(),
                        covered / len(value), sum(c.isdigit() for c in value) / len(value),
                        len(set(value)) / min(len(value), 40),
                        any(x in (path or "").lower() for x in HARMLESS_PATHS),
                        any(x in around for x in CREDENTIAL_WORDS),
                        bool(_DIGEST_NEAR.search(around)),
                        before.rstrip("\"' ")[-1:] in ("=", ":"), before[-1:] in ("'", '"')])
                    rows["cues"].append([
                        block or not placeholder and bool(_KNOWN_FORMAT.search(value)),
                        placeholder and not block, named,
                        bool(_HARMLESS_FORM.fullmatch(value) or _DIGEST_NAMED.search(before))])
            taken = pa.array(rows.pop("row"), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), pa.array(rows["start"], pa.int64()),
                 pa.array(rows["value"], pa.string()),
                 pa.array(rows["features"], pa.list_(pa.float64())),
                 pa.array(rows["cues"], pa.list_(pa.bool_()))],
                ["id", "start", "value", "features", "cues"])
    return describe


def describe_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        path_col: str | None = "source") -> DataFrame:
    """Candidates ``(id, start, value, features, cues)`` in the texts, described
    by :data:`FEATURES` and :data:`CUES`. How usual transitions between characters are, and which
    words are in the dictionary, comes from all texts."""
    counts = (docs.select(text_col).mapInArrow(_statistics, "is_word boolean, key long, n long")
              .groupBy("is_word", "key").agg(F.sum("n").alias("n")))
    counts = stored(counts, "secrets")
    words = counts.where("is_word").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 65,536 pairs and as many words as the share allows.
    usual = counts.where(~F.col("is_word") | (F.col("n") >= _DICTIONARY_SHARE * words)).toArrow()
    is_word, key, n = (usual[c].to_numpy() for c in ("is_word", "key", "n"))
    pairs = np.ones(65536)
    pairs[key[~is_word]] += n[~is_word]
    pairs = pairs.reshape(256, 256)
    transitions = np.log(pairs / pairs.sum(1, keepdims=True)).ravel()
    shared = docs.sparkSession.sparkContext.broadcast(
        (transitions, frozenset(key[is_word].tolist()) - {0}))
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), path.alias("path")
                       ).mapInArrow(_described(lambda: shared.value),
                                    f"id {docs.schema[id_col].dataType.simpleString()}, "
                                    "start long, value string, features array<double>, "
                                    "cues array<boolean>")


def labelled_by_context(candidates: DataFrame) -> DataFrame:
    """Add ``label`` to candidates whose surroundings settle what they are.

    Keys of a known format are credentials, and so is what is assigned to a
    credential's name, if it is quoted or has a digit. Placeholders aren't, nor
    are numbers, addresses, words and digests without such a name. Others get
    null.
    """
    has = {name: F.col("cues")[i] for i, name in enumerate(CUES)}
    seen = {name: F.col("features")[i] > 0 for i, name in enumerate(FEATURES)}
    telling = seen["quoted"] | (seen["digits"] & ~has["harmless_form"])
    return candidates.withColumn(
        "label", F.when(has["known_format"], 1.0)
        .when(has["placeholder"] | (has["harmless_form"] & ~has["named"]), 0.0)
        .when(has["named"] & telling, 1.0))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str | None = "source",
                 training_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """Candidates for credentials in the texts, and which of them are.

    Returns a row per candidate: the document's id, ``start`` (characters
    before it), ``value``, ``probability`` and ``secret``. A random forest
    judges the length, how usual the transitions between characters are, the
    share of dictionary words, the path and the words around. It decides on all
    candidates but keys of a known format, which are secrets.

    ``labelled`` holds earlier findings as ``features`` (as
    :func:`describe_candidates` gives them) and ``label`` (1 or 0). Without
    it, findings that their context settles serve as labels. The forest learns
    from at most ``training_rows`` of each label, drawn by hash. If one label
    is missing there is nothing to learn, and candidates labelled 1 by their
    context count as secrets.

    Null and blank texts have no candidates. Repeated rows and ids are searched
    one by one. An empty table gives no rows.
    """
    found = stored(labelled_by_context(describe_candidates(docs, id_col, text_col, path_col)),
                   "secrets")
    learnt = (labelled or found).where("label is not null").select("features", "label")
    drawn = F.xxhash64(F.lit(seed), "features")
    sample = [learnt.where(F.col("label") == x).orderBy(drawn).limit(training_rows) for x in (0, 1)]
    training = stored(sample[0].union(sample[1]).select(
        array_to_vector("features").alias("vector"), "label"), "secrets")
    if training.select("label").distinct().count() == 2:
        forest = RandomForestClassifier(featuresCol="vector", numTrees=20, maxDepth=6, seed=seed
                                        ).fit(training)
        judged = forest.transform(found.withColumn("vector", array_to_vector("features")))
        judged = judged.withColumn("probability", F.when(F.col("cues")[CUES.index("known_format")], 1.0)
                                   .otherwise(vector_to_array("probability")[1]))
    else:
        judged = found.withColumn("probability", F.coalesce("label", F.lit(0.0)))
    return judged.select(F.col("id").alias(id_col), "start", "value", "probability",
                         (F.col("probability") > 0.5).alias("secret"))


def _hidden(mask: str) -> Callable:
    def hide(texts: pa.Array, found: pa.Array) -> pa.Array:
        """Texts with ``mask`` in place of what was found in them."""
        out = []
        for text, secrets in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            if text is not None:
                parts, done = [], 0
                for x in sorted(secrets, key=lambda x: x["start"]):
                    parts.append(text[done:x["start"]])
                    done = x["start"] + len(x["value"])
                parts.append(text[done:])
                # Longer values first, as one may be part of another.
                for value in sorted({x["value"] for x in secrets}, key=len, reverse=True):
                    if len(value) >= _TELLING:
                        parts = [x.replace(value, mask) for x in parts]
                text = mask.join(parts)
            out.append(text)
        return pa.array(out, pa.string())
    return hide


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str | None = "source", mask: str = "<SECRET>") -> DataFrame:
    """``docs`` with every secret that :func:`find_secrets` finds in a row
    replaced by ``mask``, also where a long one stands again in that row.

    Rows and other columns stay as they are. Rows are told apart by a number
    stored with them, so null and repeated ids make no difference.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "secrets")
    secrets = (find_secrets(rows, id_col="_row", text_col=text_col, path_col=path_col)
               .where("secret").groupBy("_row")
               .agg(F.collect_list(F.struct("start", "value")).alias("_secrets")))
    # Only texts with secrets go through Python.
    masked = F.arrow_udf(_hidden(mask), "string")(
        F.when(F.col("_secrets").isNotNull(), F.col(text_col)), F.col("_secrets"))
    return (rows.join(secrets, "_row", "left")
            .withColumn(text_col, F.coalesce(masked, text_col)).select(*docs.columns))
