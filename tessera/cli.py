"""Command-line entry points for the batch, incremental and streaming jobs.

Run with ``spark-submit -m``-style launchers or ``python -m tessera.cli``::

    python -m tessera.cli word_count_clean --tables /data/tables --output /out/wc
    python -m tessera.cli word_count_clean --text /data/corpus --output /out/wc
    python -m tessera.cli mean_wind_by_month --tables T --output O --quarantine Q
    python -m tessera.cli mean_wind_by_month --text /data/weather --output O --quarantine Q
    python -m tessera.cli fasta_entropy --text /data/sequences --output O
    python -m tessera.cli merge_count_results --text /out/wc --output O --quarantine Q [--newest N]
    python -m tessera.cli station_daily_summary --tables T --output O
    python -m tessera.cli missing_burned_area --tables T --output O --quarantine Q
    python -m tessera.cli expand_archives --input /uploads --output O --quarantine Q
    python -m tessera.cli daily_word_count_upsert --tables T --store S [--day 2026-03-01]
    python -m tessera.cli word_index --tables T --store S
    python -m tessera.cli phrase_occurrences --store S --phrase "of the" --output O
    python -m tessera.cli streaming_word_count --landing L --state S

``--tables`` is a folder of input tables (``corpus_lines.parquet`` and so
on); ``--text`` reads plain text files line by line instead.  Every job
refuses to write into an existing output folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tessera.operators import words
from tessera.plans import corpus, files, incremental, model, phrase_index, results, rollups, sequences, weather
from tessera.sinks.kv_text import write_kv_text
from tessera.sources.tables import scan_text
from tessera.streaming import jobs as streaming
from tessera.streaming import silence

TEXT_JOBS = ("word_count_clean", "word_count_raw", "term_count", "smoke_constant")
WEATHER_JOBS = {
    "mean_temperature": weather.run_mean_temperature,
    "mean_wind_by_month": weather.run_mean_wind_by_month,
    "max_wind_temp_by_month": weather.run_max_wind_temp_by_month,
    "max_wind_temp_by_weekday": weather.run_max_wind_temp_by_weekday,
    "parse_weather_lines": weather.run_parse_weather_lines,
}
STREAMING_JOBS = {
    "streaming_word_count": streaming.run_streaming_word_count,
    "streaming_term_count": streaming.run_streaming_term_count,
    "streaming_mean_wind_by_month": streaming.run_streaming_mean_wind_by_month,
    "streaming_max_wind_temp_by_month": streaming.run_streaming_max_wind_temp_by_month,
    "mean_temperature_restart": streaming.run_mean_temperature_restart,
    "streaming_base_counts": streaming.run_streaming_base_counts,
    "streaming_expand_archives": streaming.run_streaming_expand_archives,
    "silent_stations": silence.run_silent_stations,
}


def _text_job(spark: SparkSession, job: str, args) -> None:
    if args.tables:
        runner = {
            "word_count_clean": corpus.run_word_count_clean,
            "word_count_raw": corpus.run_word_count_raw,
            "term_count": corpus.run_term_count,
            "smoke_constant": corpus.run_smoke_constant,
        }[job]
        runner(spark, args.tables, args.output)
        return
    lines = scan_text(spark, args.text)
    if job == "word_count_clean":
        write_kv_text(words.word_counts(lines), "word", "n", args.output)
    elif job == "word_count_raw":
        write_kv_text(words.raw_token_counts(lines), "token", "n", args.output)
    elif job == "term_count":
        write_kv_text(words.term_count(lines, corpus.DEFAULT_TERM), "word", "n", args.output)
    else:
        seen = lines.groupBy().count().where("count > 0")
        row = seen.select(F.lit(corpus.SMOKE_KEY + corpus.SMOKE_VALUE).alias("key"), F.lit(corpus.SMOKE_NUMBER).alias("value"))
        write_kv_text(row, "key", "value", args.output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    parser.add_argument("job")
    parser.add_argument("--tables", help="folder of input tables")
    parser.add_argument("--text", help="text file or folder, read line by line")
    parser.add_argument("--input", help="a folder of input files (archives may also be a Parquet table)")
    parser.add_argument("--output")
    parser.add_argument("--quarantine")
    parser.add_argument("--newest", help="folder for each key's count in the newest result folder")
    parser.add_argument("--store", help="summary table folder of an incremental job")
    parser.add_argument("--day", action="append", help="landing day to merge (repeatable; default all)")
    parser.add_argument("--landing", help="folder that input files land in")
    parser.add_argument("--state", help="checkpoint and state folder of a streaming job")
    parser.add_argument("--separator")
    parser.add_argument("--phrase", action="append", help="phrase to find in the stored word index (repeatable)")
    parser.add_argument("--m", type=int, default=16)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    job = args.job
    if job in TEXT_JOBS:
        _text_job(spark, job, args)
    elif job in WEATHER_JOBS:
        if args.text:
            weather.run_from_text(spark, job, args.text, args.output, args.quarantine)
        else:
            WEATHER_JOBS[job](spark, args.tables, args.output, args.quarantine)
    elif job == "mean_wind_partials":
        weather.run_mean_wind_partials(spark, args.tables, args.output)
    elif job == "word_index":
        phrase_index.store_word_index(spark, args.tables, args.store)
    elif job == "phrase_occurrences":
        phrase_index.find_phrases(spark, args.store, args.phrase or phrase_index.PHRASES).write.parquet(args.output)
    elif job == "base_counts":
        sequences.run_base_counts(spark, args.tables, args.output)
    elif job == "mask_low_complexity":
        sequences.run_mask_low_complexity(spark, args.tables, args.output)
    elif job == "latest_count_results":
        results.run_latest_count_results(spark, args.tables, args.store)
    elif job == "fasta_entropy" and args.text:
        sequences.run_fasta_entropy_from_files(spark, args.text, args.output)
    elif job == "fasta_entropy":
        sequences.run_fasta_entropy(spark, args.tables, args.output)
    elif job == "merge_count_results" and args.text:
        results.run_merge_result_folders(spark, args.text, args.output, args.quarantine, args.newest)
    elif job == "merge_count_results":
        results.run_merge_count_results(spark, args.tables, args.output)
    elif job == "read_count_results":
        results.run_read_count_results(spark, args.tables, args.output, args.quarantine)
    elif job == "compact_small_files" and args.input:
        files.write_compacted_folders(files.read_small_files(spark, args.input), args.output, args.separator)
    elif job == "compact_small_files":
        files.run_compact_small_files(spark, args.tables, args.output, args.separator)
    elif job == "compact_small_files_to_n" and args.input:
        files.write_parts(files.read_small_files(spark, args.input), args.output, args.m, args.separator)
    elif job == "compact_small_files_to_n":
        files.run_compact_small_files_to_n(spark, args.tables, args.output, args.m, args.separator)
    elif job == "expand_archives":
        files.run_expand_archives(spark, args.input, args.output, args.quarantine)
    elif job == "daily_word_count_upsert":
        incremental.run_daily_word_count_upsert(spark, args.tables, args.store, args.day)
    elif job == "daily_mean_wind_upsert":
        incremental.run_daily_mean_wind_upsert(spark, args.tables, args.store, args.day)
    elif job == "daily_word_counts":
        corpus.write_daily_word_counts(corpus.daily_word_counts(spark, args.tables), args.output)
    elif job == "station_daily_summary":
        rollups.write_station_daily_summary(spark, args.tables, args.output)
    elif job == "missing_burned_area":
        model.run_missing_burned_area(spark, args.tables, args.output, args.quarantine)
    elif job in STREAMING_JOBS:
        STREAMING_JOBS[job](spark, args.landing, args.state)
    else:
        parser.error(f"unknown job {job}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
