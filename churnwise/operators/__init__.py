"""DataFrame operators: silver cleaning, churn signals, scoring, reports and alerts."""
