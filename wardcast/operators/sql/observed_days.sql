SELECT DISTINCT event_date FROM ${dated_reports} WHERE event_date BETWEEN DATE '2002-05-05' AND DATE '2023-07-15'
