"""Jobs: each takes a SparkSession and the folder of given tables and returns a
DataFrame; jobs that store results write them to a warehouse first."""
