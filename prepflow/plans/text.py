"""Text model jobs over reviews, requests, the knowledge base and the lexicon.

Each job reads its tables and returns one row per answered item. The
request-driven jobs take the requests of their model type; the lexicon
provides dictionaries, gazetteer terms and zero-shot label descriptions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (ElementwiseProduct, HashingTF, IDF, IndexToString, Normalizer,
                                StringIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.functions.text import has_extension, is_blank, tokens
from prepflow.operators import chunking, retrieval
from prepflow.operators import text_models as tm
from prepflow.session import read_table, saved


def _requests(spark: SparkSession, tables_dir: str, model_type: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests").where(F.col("model_type") == model_type)


def _lexicon(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon").where(F.col("kind") == kind)


def review_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights of every review with text."""
    docs = read_table(spark, tables_dir, "reviews").where(F.col("text").isNotNull()).select("review_id", "text")
    weights, _ = tm.tfidf(docs, ["review_id"], "text")
    return weights


# --- classifiers ---------------------------------------------------------------------------------

# Terms are hashed to this many features: it bounds a model's size, whatever the vocabulary.
HASHED_FEATURES = 1 << 15


def fit_text_classifier(train: DataFrame, text_col: str, label_col: str, max_iter: int = 1000,
                        features: int = HASHED_FEATURES) -> PipelineModel:
    """TF-IDF (``tf * (idf + 1)``, L2-normalised) of hashed terms and L2 logistic regression with C = 1.

    Terms that share a feature count as one; with many more features than terms in a
    text this hardly matters. MLlib's IDF omits the ``+ 1``; it is restored by scaling
    the counts with ``idf + 1``. ``regParam = 1/n`` turns MLlib's mean loss into the
    sum-of-losses objective with C = 1.
    """
    counts = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features)
    tf = counts.transform(train.select("*", tokens(F.col(text_col)).alias("_tokens")))
    idf = IDF(inputCol="_tf", outputCol="_unused").fit(tf)
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf.idf.toArray() + 1.0), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(inputCol="_tfidf", outputCol="features", p=2.0)
    indexer = StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="_label", predictionCol="_pred",
                            probabilityCol="_prob", regParam=1.0 / max(idf.numDocs, 1), elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, family="multinomial")
    fitted = Pipeline(stages=[scale, norm, indexer, lr]).fit(tf)
    decode = IndexToString(inputCol="_pred", outputCol="predicted", labels=fitted.stages[2].labels)
    return PipelineModel([counts, scale, norm, fitted.stages[3], decode])


def classify_texts(model: PipelineModel, docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with the ``predicted`` label and its ``probability``."""
    out = model.transform(docs.select("*", tokens(F.col(text_col)).alias("_tokens")))
    return out.withColumn("probability", F.array_max(vector_to_array("_prob")))


def _reviews_split(spark: SparkSession, tables_dir: str, label_col: str):
    reviews = read_table(spark, tables_dir, "reviews").where(F.col("text").isNotNull())
    return reviews.where(F.col(label_col).isNotNull()), reviews.where(F.col(label_col).isNull())


def review_topics_lr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic of each unlabelled review by TF-IDF logistic regression on the labelled ones."""
    train, todo = _reviews_split(spark, tables_dir, "topic")
    model = fit_text_classifier(train, "text", "topic")
    return classify_texts(model, todo, "text").select("review_id", F.col("predicted").alias("topic"))


def review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of each unlabelled review with the model's probability of it."""
    train, todo = _reviews_split(spark, tables_dir, "sentiment")
    model = fit_text_classifier(train, "text", "sentiment")
    return classify_texts(model, todo, "text").select("review_id", F.col("predicted").alias("sentiment"),
                                                      "probability")


def review_topics_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic of each unlabelled review by multinomial naive Bayes over TF-IDF weights."""
    train, todo = _reviews_split(spark, tables_dir, "topic")
    return tm.naive_bayes_topics(train.select("review_id", "text", "topic"), todo.select("review_id", "text"),
                                 "review_id", "text", "topic")


# --- generation and filling ------------------------------------------------------------------------

def _review_successors(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = read_table(spark, tables_dir, "reviews").where(F.col("text").isNotNull())
    return tm.best_successors(tm.transitions(corpus, "text"))


def generated_continuations(spark: SparkSession, tables_dir: str, steps: int = 5) -> DataFrame:
    """Prompts extended by the most frequent next word, up to five words."""
    prompts = _requests(spark, tables_dir, "text-generation").select(
        "request_id", tokens(F.col("text")).alias("t")).where(F.size("t") > 0)
    prompts = prompts.select("request_id", F.element_at("t", -1).alias("last"))
    return tm.extend_prompts(prompts, _review_successors(spark, tables_dir), "request_id", "last", steps)


def filled_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent successor of the word before ``[MASK]``, with its share."""
    reqs = _requests(spark, tables_dir, "fill-mask").where(F.col("text").contains("[MASK]"))
    before = F.substring_index(F.col("text"), "[MASK]", 1)
    prev = reqs.select("request_id", F.try_element_at(tokens(before), F.lit(-1)).alias("word"))
    succ = _review_successors(spark, tables_dir)
    out = prev.join(succ, "word", "left")
    return out.select("request_id", F.col("next").alias("token"),
                      F.when(F.col("next").isNotNull(), F.col("n") / F.col("total")).alias("probability"))


# --- summaries and retrieval -------------------------------------------------------------------

def kb_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-sentence extractive summaries of the plain-text knowledge-base documents."""
    kb = read_table(spark, tables_dir, "kb_files")
    docs = kb.where(has_extension("doc_path", (".txt", ".md", ".rst")) & F.col("content").isNotNull())
    return tm.extractive_summaries(docs.select("doc_path", "content"), "doc_path", "content", 3)


def kb_answers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three knowledge-base passages most similar to each question."""
    kb = read_table(spark, tables_dir, "kb_files").where(F.col("content").isNotNull())
    passages = saved(chunking.chunk_text(kb.select("doc_path", "content"), "content", keep=["doc_path"]), "passages")
    weights, idf = tm.tfidf(passages, ["doc_path", "chunk_index"], "text")
    questions = _requests(spark, tables_dir, "question-answering").where(F.col("text").isNotNull())
    q_w = tm.weigh_with(questions.select("request_id", "text"), ["request_id"], saved(idf, "idf"), "text")
    index = retrieval.index_passages(weights, ["doc_path", "chunk_index"])
    return retrieval.most_similar(q_w, index, "request_id", k)


# --- lexicon-driven models ---------------------------------------------------------------------------

def zero_shot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each zero-shot request, the candidate label whose description is most similar."""
    labels = _lexicon(spark, tables_dir, "label").select(F.col("term").alias("label"), F.col("value").alias("text"))
    label_w, idf = tm.tfidf(labels, ["label"], "text")
    reqs = _requests(spark, tables_dir, "zero-shot-classification")
    usable = reqs.where(F.col("text").isNotNull() & ~is_blank("text"))
    text_w = tm.weigh_with(usable.select("request_id", "text"), ["request_id"], idf, "text")
    cands = usable.select("request_id", F.explode(F.array_distinct("candidate_labels")).alias("label")).join(
        labels.select("label"), "label", "left_semi")
    dots = cands.join(label_w.withColumnRenamed("weight", "lw"), "label").join(text_w, ["request_id", "term"]).groupBy(
        "request_id", "label").agg(
        F.sum(F.col("weight") * F.col("lw")).alias("score"))
    scored = cands.join(dots, ["request_id", "label"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    best = scored.groupBy("request_id").agg(F.min(F.struct(-F.round("score", 6), F.col("label"), F.col("score")))
                                             .alias("_b"))
    picked = best.select("request_id", F.col("_b.label").alias("label"), F.col("_b.score").alias("score"))
    return reqs.select("request_id").join(picked, "request_id", "left")


def translations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Translation requests translated word by word with the lexicon's dictionary."""
    reqs = _requests(spark, tables_dir, "translation").where(F.col("text").isNotNull())
    dictionary = _lexicon(spark, tables_dir, "translation").select("lex_id", "term", "value")
    return tm.translate_words(reqs.select("request_id", "text"), "request_id", "text", dictionary)


def request_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisations, places (gazetteer) and e-mail addresses in entity-recognition requests."""
    reqs = _requests(spark, tables_dir, "token-classification-ner").where(F.col("text").isNotNull())
    gazetteer = _lexicon(spark, tables_dir, "entity")
    return tm.extract_entities(reqs.select("request_id", "text"), "request_id", "text", gazetteer)


# --- reference SQL (DuckDB) -------------------------------------------------------------------------

_TOK = r"list_transform(regexp_extract_all({x}, '[\p{{L}}\p{{N}}]+'), lambda t: lower(t))"


def _tok(x: str) -> str:
    return _TOK.format(x=x)


def _tfidf_sql(docs: str, ids: str) -> str:
    """Weights of ``docs`` (columns ``{ids}, text``) as ``{ids}, term, weight``; also leaves ``idf``."""
    return f"""
d AS ({docs}),
tf AS (SELECT {ids}, term, count(*) AS tf FROM (SELECT {ids}, unnest({_tok('text')}) AS term FROM d)
       GROUP BY ALL),
idf AS (SELECT term, ln((1 + (SELECT count(*) FROM d)) / (1 + count(*))) + 1 AS idf FROM tf GROUP BY term),
raw AS (SELECT {ids}, term, tf * idf AS w FROM tf JOIN idf USING (term)),
wts AS (SELECT {ids}, term, w / sqrt(sum(w * w) OVER (PARTITION BY {ids})) AS weight FROM raw)"""


REVIEW_TFIDF_SQL = ("WITH " + _tfidf_sql("SELECT review_id, text FROM reviews WHERE text IS NOT NULL",
                                         "review_id") + " SELECT review_id, term, weight FROM wts")

_SUCC_SQL = f"""
toks AS (SELECT {_tok('text')} AS t FROM reviews WHERE text IS NOT NULL),
pairs AS (SELECT t[i] AS word, t[i + 1] AS nxt FROM (SELECT t, unnest(range(1, len(t))) AS i FROM toks)),
cnt AS (SELECT word, nxt, count(*) AS n FROM pairs GROUP BY ALL),
succ AS (SELECT word, arg_min(nxt, [-n::DOUBLE, 0]) AS nxt0, max(n) AS n, sum(n) AS total FROM (
           SELECT word, nxt, n, row_number() OVER (PARTITION BY word ORDER BY n DESC, nxt) AS r FROM cnt)
         GROUP BY word),
best AS (SELECT word, nxt, n FROM (SELECT word, nxt, n, row_number() OVER (PARTITION BY word ORDER BY n DESC, nxt)
                                   AS r FROM cnt) WHERE r = 1),
tot AS (SELECT word, sum(n) AS total FROM cnt GROUP BY word)"""

FILLED_MASKS_SQL = f"""
WITH {_SUCC_SQL},
q AS (SELECT request_id, {_tok("split_part(text, '[MASK]', 1)")} AS t FROM requests
      WHERE model_type = 'fill-mask' AND text LIKE '%[MASK]%')
SELECT q.request_id, b.nxt AS token, CASE WHEN b.nxt IS NOT NULL THEN b.n / tot.total END AS probability
FROM q LEFT JOIN best b ON b.word = q.t[len(q.t)] LEFT JOIN tot ON tot.word = q.t[len(q.t)]
"""

GENERATED_CONTINUATIONS_SQL = f"""
WITH RECURSIVE {_SUCC_SQL},
p AS (SELECT request_id, {_tok('text')} AS t FROM requests WHERE model_type = 'text-generation'),
walk(request_id, cur, path, step) AS (
  SELECT request_id, t[len(t)], []::VARCHAR[], 0 FROM p WHERE len(t) > 0
  UNION ALL
  SELECT w.request_id, b.nxt, list_append(w.path, b.nxt), w.step + 1
  FROM walk w JOIN best b ON b.word = w.cur WHERE w.step < 5)
SELECT request_id, array_to_string(arg_max(path, step), ' ') AS continuation, CAST(max(step) AS INTEGER) AS steps
FROM walk GROUP BY request_id
"""

TRANSLATIONS_SQL = """
WITH dict AS (SELECT term, arg_min(value, lex_id) AS value FROM lexicon WHERE kind = 'translation' GROUP BY term),
r AS (SELECT request_id, text FROM requests WHERE model_type = 'translation' AND text IS NOT NULL),
w AS (SELECT request_id, generate_subscripts(words, 1) AS pos, unnest(words) AS word
      FROM (SELECT request_id, WORDS AS words FROM r))
SELECT r.request_id, coalesce(string_agg(coalesce(d.value, w.word), ' ' ORDER BY w.pos), '') AS text
FROM r LEFT JOIN w USING (request_id) LEFT JOIN dict d ON d.term = w.word
GROUP BY r.request_id
"""

ZERO_SHOT_LABELS_SQL = f"""
WITH {_tfidf_sql("SELECT term AS label, value AS text FROM lexicon WHERE kind = 'label'", "label")},
r AS (SELECT * FROM requests WHERE model_type = 'zero-shot-classification'),
u AS (SELECT request_id, text FROM r WHERE text IS NOT NULL AND WSTRIM(text) <> ''),
qtf AS (SELECT request_id, term, count(*) AS tf FROM (SELECT request_id, unnest({_tok('text')}) AS term FROM u)
        GROUP BY ALL),
qraw AS (SELECT request_id, term, tf * idf AS w FROM qtf JOIN idf USING (term)),
qw AS (SELECT request_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY request_id)) AS weight FROM qraw),
c AS (SELECT DISTINCT u.request_id, unnest(r.candidate_labels) AS label FROM u JOIN r USING (request_id)),
cl AS (SELECT c.* FROM c WHERE label IN (SELECT label FROM d)),
dots AS (SELECT qw.request_id, wts.label, sum(qw.weight * wts.weight) AS score FROM qw JOIN wts USING (term)
         GROUP BY ALL),
s AS (SELECT cl.request_id, cl.label, coalesce(dots.score, 0.0) AS score FROM cl LEFT JOIN dots USING (request_id, label)),
b AS (SELECT request_id, label, score FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                              ORDER BY round(score, 6) DESC, label) AS rk FROM s) WHERE rk = 1)
SELECT r.request_id, b.label, b.score FROM r LEFT JOIN b USING (request_id)
"""

def question_scores_sql(passages: str, ids: str, question_id: str) -> str:
    """``r`` with ``question_id, ids, score, rank`` for the questions in ``q`` (``question_id, text``)."""
    return f"""{_tfidf_sql(passages, ids)},
qtf AS (SELECT {question_id}, term, count(*) AS tf FROM (SELECT {question_id}, unnest({_tok('text')}) AS term FROM q)
        GROUP BY ALL),
qraw AS (SELECT {question_id}, term, tf * idf AS w FROM qtf JOIN idf USING (term)),
qw AS (SELECT {question_id}, term, w / sqrt(sum(w * w) OVER (PARTITION BY {question_id})) AS weight FROM qraw),
s AS (SELECT {question_id}, {ids}, sum(qw.weight * wts.weight) AS score
      FROM qw JOIN wts USING (term) GROUP BY ALL HAVING sum(qw.weight * wts.weight) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY {question_id} ORDER BY round(score, 6) DESC, {ids}) AS rank FROM s)"""


KB_ANSWERS_SQL = f"""
WITH ch AS (SELECT doc_path, CAST(i - 1 AS INTEGER) AS chunk_index,
                   array_to_string(list_slice(w, s + 1, s + 500), ' ') AS text
            FROM (SELECT doc_path, w, unnest(range(0, greatest(len(w) - 50, 1), 450)) AS s,
                         generate_subscripts(range(0, greatest(len(w) - 50, 1), 450), 1) AS i
                  FROM (SELECT doc_path, WORDS_CONTENT AS w FROM kb_files WHERE content IS NOT NULL)
                  WHERE len(w) > 0)),
q AS (SELECT request_id, text FROM requests WHERE model_type = 'question-answering' AND text IS NOT NULL),
{question_scores_sql("SELECT doc_path, chunk_index, text FROM ch", "doc_path, chunk_index", "request_id")}
SELECT request_id, CAST(rank AS INTEGER) AS rank, doc_path, chunk_index, score FROM r WHERE rank <= 3
"""

KB_SUMMARIES_SQL = f"""
WITH {_tfidf_sql("SELECT doc_path, content AS text FROM kb_files WHERE content IS NOT NULL AND "
                 "(doc_path LIKE '%.txt' OR doc_path LIKE '%.md' OR doc_path LIKE '%.rst')", "doc_path")},
sp AS (SELECT doc_path, SENTENCES AS parts FROM d),
st AS (SELECT doc_path, generate_subscripts(parts, 1) AS pos, unnest(parts) AS sentence FROM sp),
ss AS (SELECT doc_path, pos, sentence FROM st WHERE sentence <> ''),
tk AS (SELECT doc_path, pos, unnest({_tok('sentence')}) AS term FROM ss),
sc AS (SELECT tk.doc_path, tk.pos, avg(coalesce(wts.weight, 0)) AS score FROM tk
       LEFT JOIN wts USING (doc_path, term) GROUP BY ALL),
al AS (SELECT ss.*, coalesce(sc.score, 0.0) AS score FROM ss LEFT JOIN sc USING (doc_path, pos)),
pk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY round(score, 6) DESC, pos) AS r
                      FROM al) WHERE r <= 3)
SELECT doc_path, string_agg(sentence, ' ' ORDER BY pos) AS summary FROM pk GROUP BY doc_path
"""

REVIEW_TOPICS_NB_SQL = f"""
WITH {_tfidf_sql("SELECT review_id, text FROM reviews WHERE text IS NOT NULL AND topic IS NOT NULL", "review_id")},
lab AS (SELECT review_id, topic FROM reviews WHERE text IS NOT NULL AND topic IS NOT NULL),
ct AS (SELECT topic, term, sum(weight) AS s FROM wts JOIN lab USING (review_id) GROUP BY ALL),
tot AS (SELECT topic, sum(s) AS t FROM ct GROUP BY topic),
v AS (SELECT count(*) AS v FROM idf),
pri AS (SELECT topic, ln(count(*) / (SELECT count(*) FROM lab)) AS prior FROM lab GROUP BY topic),
te AS (SELECT review_id, text FROM reviews WHERE text IS NOT NULL AND topic IS NULL),
ttf AS (SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest({_tok('text')}) AS term FROM te)
        GROUP BY ALL),
traw AS (SELECT review_id, term, tf * idf AS w FROM ttf JOIN idf USING (term)),
tw AS (SELECT review_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS weight FROM traw),
pairs AS (SELECT te.review_id, pri.topic, pri.prior FROM te, pri),
sc AS (SELECT p.review_id, p.topic, p.prior + coalesce(sum(tw.weight * ln((coalesce(ct.s, 0) + 1) /
              (tot.t + (SELECT v FROM v)))), 0) AS score
       FROM pairs p JOIN tot USING (topic) LEFT JOIN tw ON tw.review_id = p.review_id
       LEFT JOIN ct ON ct.topic = p.topic AND ct.term = tw.term
       GROUP BY p.review_id, p.topic, p.prior)
SELECT review_id, topic FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY round(score, 6) DESC,
                                                           topic) AS r FROM sc) WHERE r = 1
"""


def _finish_sql() -> None:
    from prepflow.plans.sql_helpers import WS_RE2, WS_SQL, words_sql
    g = globals()
    g["TRANSLATIONS_SQL"] = TRANSLATIONS_SQL.replace("WORDS", words_sql("text"))
    g["ZERO_SHOT_LABELS_SQL"] = ZERO_SHOT_LABELS_SQL.replace("WSTRIM(text)", f"trim(text, {WS_SQL})")
    g["KB_ANSWERS_SQL"] = KB_ANSWERS_SQL.replace("WORDS_CONTENT", words_sql("content"))
    split = (f"list_transform(string_split(regexp_replace(text, '([.!?]){WS_RE2}+', '\\1' || chr(0), 'g'), "
             f"chr(0)), lambda s: trim(s, {WS_SQL}))")
    g["KB_SUMMARIES_SQL"] = KB_SUMMARIES_SQL.replace("SENTENCES", split)


_finish_sql()
