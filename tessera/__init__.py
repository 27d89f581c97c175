"""tessera: batch and streaming analytics for text corpora, weather
observations, FASTA sequences, stored count results and uploaded files,
expressed as Spark DataFrame jobs."""
