-- Each group's last commit in each partition.
SELECT consumer_group, partition_id, committed_offset FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
