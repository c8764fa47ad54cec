"""Employee staging, cleaning, imputation audits, headcounts and incremental loads."""
