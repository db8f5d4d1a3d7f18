-- Net paid per store state.
SELECT s_state, sum(ss_net_paid) AS net_paid FROM store_sales JOIN store ON ss_store_sk = s_store_sk GROUP BY s_state
