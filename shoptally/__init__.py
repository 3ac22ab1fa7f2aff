"""Web shop event metrics on Spark: streaming jobs over two topics and batch reports over their archive."""
