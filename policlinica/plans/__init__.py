"""The clinic's jobs as DataFrame plans: warehouse loads, reports, intake, audits and analyses."""
