"""What users ask about that the knowledge base doesn't mention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.functions.text import tokens
from prepflow.plans.knowledge import READABLE_DOCUMENTS_SQL, documents_from_table
from prepflow.plans.sql_helpers import tokens_sql
from prepflow.session import read_table
from prepflow.sources.files import readable_documents


def missing_terms(questions: DataFrame, documents: DataFrame) -> DataFrame:
    """``term, chat_questions, request_questions, first_asked, last_asked`` of terms that no document has.

    ``questions`` have ``text``, ``asked_at`` and ``from_chat``, a boolean;
    ``documents`` have ``text``. A question counts once for each of its terms.
    Both sides are down to one row per term before they meet.
    """
    asked = (questions.select("asked_at", "from_chat", F.explode(F.array_distinct(tokens(F.col("text")))).alias("term"))
             .groupBy("term").agg(F.count_if("from_chat").alias("chat_questions"),
                                  F.count_if(~F.col("from_chat")).alias("request_questions"),
                                  F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked")))
    known = documents.select(F.explode(F.array_distinct(tokens(F.col("text")))).alias("term")).distinct()
    return asked.join(known, "term", "left_anti")


def knowledge_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of user turns and of questions sent as requests that no readable document mentions."""
    turns = read_table(spark, tables_dir, "chat_turns").where("role = 'user'").distinct()
    requests = read_table(spark, tables_dir, "requests").where("model_type = 'question-answering'")
    questions = turns.select(F.col("content").alias("text"), F.col("sent_at").alias("asked_at"), F.lit(True).alias("from_chat")).union(
        requests.select("text", "received_at", F.lit(False)))
    return missing_terms(questions, readable_documents(documents_from_table(read_table(spark, tables_dir, "kb_files"))))


KNOWLEDGE_GAPS_SQL = f"""
WITH q AS (SELECT content AS text, sent_at AS asked_at, true AS chat FROM (SELECT DISTINCT * FROM chat_turns) WHERE role = 'user'
           UNION ALL SELECT text, received_at, false FROM requests WHERE model_type = 'question-answering'),
a AS (SELECT unnest(list_distinct({tokens_sql('text')})) AS term, asked_at, chat FROM q),
k AS (SELECT DISTINCT unnest({tokens_sql('text')}) AS term FROM ({READABLE_DOCUMENTS_SQL}))
SELECT term, count(*) FILTER (chat) AS chat_questions, count(*) FILTER (NOT chat) AS request_questions,
       min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM a WHERE term NOT IN (SELECT term FROM k) GROUP BY term
"""
