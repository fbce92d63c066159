"""DataFrame operators that Spark lacks, designed to give exact results under heavy key skew."""
