"""Jobs over the bank's feeds: bronze, silver and gold builds, BI reports,
audits and analytics.  Each job takes a Spark session and a feed folder."""
