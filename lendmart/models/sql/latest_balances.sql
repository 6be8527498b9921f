-- Each loan's last balance.
SELECT * FROM balances QUALIFY month = max(month) OVER (PARTITION BY loan_number)
