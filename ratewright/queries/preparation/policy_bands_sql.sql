-- uses: twice_levelled_policies
SELECT policy_id, COLUMNS('^db_(.*)') AS '\1' FROM twice_levelled_policies
