"""Table operators of the admissions funnel.  Each is a lazy function of
DataFrames; compose them with ``DataFrame.transform``."""
