SELECT DISTINCT ward FROM crimes WHERE ward <> 0
